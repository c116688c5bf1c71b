WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY flight_number) AS size FROM bookings QUALIFY size >= 5
)
SELECT a.flight_number AS flight_a, b.flight_number AS flight_b, count(*) AS shared_passengers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.passenger_id = b.passenger_id AND a.flight_number < b.flight_number
GROUP BY a.flight_number, b.flight_number, a.size, b.size
HAVING similarity >= 0.5
