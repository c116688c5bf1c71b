SELECT airline, flight_year,
       count(*) FILTER (age BETWEEN 0 AND 17) AS age_0_17,
       count(*) FILTER (age BETWEEN 18 AND 34) AS age_18_34,
       count(*) FILTER (age BETWEEN 35 AND 49) AS age_35_49,
       count(*) FILTER (age BETWEEN 50 AND 64) AS age_50_64,
       count(*) FILTER (age >= 65) AS age_65_up,
       count(*) FILTER (coalesce(age, -1) < 0) AS age_unknown
FROM flights
JOIN text_tickets USING (flight_number)
LEFT JOIN current_passengers USING (passenger_id)
GROUP BY ALL
