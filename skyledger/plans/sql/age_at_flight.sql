WITH flown AS (
    SELECT flight_year, flight_month, flight_number,
           try_cast(flight_year AS INT) - year(born)
               - (month(born) * 100 + day(born) > try_cast(flight_month AS INT) * 100 + 1)::INT
               AS years
    FROM (SELECT DISTINCT flight_year, flight_month, flight_number FROM dated_flights)
    JOIN text_tickets USING (flight_number)
    LEFT JOIN current_passengers USING (passenger_id)
)
SELECT flight_year, flight_month, flight_number, count(*) AS ticket_count,
       count(*) FILTER (years BETWEEN 0 AND 17) AS minor_count,
       count(*) FILTER (years < 0) AS unborn_count, count(*) - count(years) AS unknown_count,
       avg(years) FILTER (years >= 0) AS mean_age
FROM flown
GROUP BY ALL
