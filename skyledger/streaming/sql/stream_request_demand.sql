SELECT window_start, endpoint, sum(asked)::BIGINT AS request_count,
       first(flight_param ORDER BY asked DESC, flight_param) AS top_param, max(asked) AS top_count
FROM (
    SELECT time_bucket(INTERVAL 20 MINUTES, requested_at) AS window_start, endpoint, flight_param,
           count(DISTINCT request_id) AS asked
    FROM flight_requests
    GROUP BY ALL
)
GROUP BY ALL
