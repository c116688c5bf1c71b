WITH activity AS (
    SELECT DISTINCT airline, passenger_id, flight_year
    FROM flights JOIN text_tickets USING (flight_number)
    WHERE airline IS NOT NULL AND passenger_id IS NOT NULL
), members AS (
    SELECT airline, passenger_id, min(flight_year) AS cohort_year,
           count(*) OVER (PARTITION BY airline, min(flight_year)) AS cohort_size
    FROM activity
    GROUP BY airline, passenger_id
)
SELECT airline, cohort_year, flight_year, count(*) AS active_passengers, cohort_size,
       count(*) / cohort_size AS retention
FROM activity JOIN members USING (airline, passenger_id)
GROUP BY airline, cohort_year, flight_year, cohort_size
