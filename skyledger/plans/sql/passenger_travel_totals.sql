WITH taken AS (
    SELECT passenger_id, f.*, count(*) OVER (PARTITION BY passenger_id, airline) AS with_airline
    FROM bookings b JOIN described_flights f ON f.flight_number = b.flight_number::VARCHAR
)
SELECT passenger_id, ticket_count, count(flight_year) AS flight_count,
       coalesce(sum(distance), 0) AS total_distance,
       count(DISTINCT destination_country) AS country_count,
       first(airline ORDER BY with_airline DESC, airline) FILTER (airline IS NOT NULL)
           AS favourite_airline
FROM (SELECT passenger_id, count(*) AS ticket_count FROM tickets GROUP BY ALL)
LEFT JOIN taken USING (passenger_id)
WHERE passenger_id IS NOT NULL
GROUP BY ALL
