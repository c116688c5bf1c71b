WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY passenger_id) AS size FROM bookings QUALIFY size >= 3
)
SELECT a.passenger_id AS passenger_a, b.passenger_id AS passenger_b, count(*) AS shared_flights,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.flight_number = b.flight_number AND a.passenger_id < b.passenger_id
GROUP BY a.passenger_id, b.passenger_id, a.size, b.size
HAVING count(*) >= 3
