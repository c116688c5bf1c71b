WITH requests AS (
    SELECT DISTINCT request_id, endpoint, try_cast(flight_param AS BIGINT) AS flight_number,
           endpoint IN ('tickets', 'manifest')
               AND regexp_full_match(flight_param, ' *[+-]?[0-9]+ *') AS is_valid
    FROM flight_requests
), answers AS (
    SELECT endpoint, flight_number, count(*) AS length,
           arg_min_null(passenger_id, place) AS first_passenger_id,
           arg_max_null(passenger_id, place) AS last_passenger_id
    FROM (
        SELECT 'tickets' AS endpoint, flight_number, passenger_id, ticket_seq AS place FROM tickets
        UNION ALL SELECT 'manifest', flight_number, passenger_id, position FROM manifests
    )
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN length > 0 THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN is_valid THEN coalesce(length, 0) END AS row_count,
       first_passenger_id, last_passenger_id
FROM requests r
LEFT JOIN answers a
    ON a.endpoint = r.endpoint AND a.flight_number = CASE WHEN is_valid THEN r.flight_number END
