SELECT aircraft_type, count(DISTINCT aircraft_id) AS aircraft_count,
       count(*) - count(flight_year) AS idle_count, count(flight_year) AS flight_count,
       avg(distance) AS mean_distance, median(sold) AS median_tickets
FROM current_aircrafts LEFT JOIN described_flights USING (aircraft_id)
GROUP BY aircraft_type
