WITH ages AS (
    SELECT origin_iata, destination_iata, avg(age) AS mean_age
    FROM flights
    JOIN text_tickets USING (flight_number)
    JOIN current_passengers USING (passenger_id)
    GROUP BY ALL
)
SELECT origin_iata, destination_iata, count(*) AS flight_count,
       count(DISTINCT airline) AS airline_count, coalesce(sum(sold), 0)::BIGINT AS ticket_count,
       any_value(mean_age) AS mean_age, any_value(distance) AS distance
FROM described_flights LEFT JOIN ages USING (origin_iata, destination_iata)
WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
GROUP BY ALL
