WITH ages AS (
    SELECT passenger_id,
           2025 - year(born) - (month(born) * 100 + day(born) > 228)::INT AS old_age,
           2025 - year(born) - (month(born) * 100 + day(born) > 301)::INT AS new_age
    FROM born_passengers
)
SELECT flight_number, round_even(avg(old_age), 0)::BIGINT AS age_before,
       round_even(avg(new_age), 0)::BIGINT AS age_after,
       count(*) FILTER (new_age > old_age) AS birthday_count
FROM tickets JOIN ages USING (passenger_id)
WHERE flight_number IS NOT NULL
GROUP BY flight_number
HAVING birthday_count > 0
