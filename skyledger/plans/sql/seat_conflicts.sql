SELECT flight_number, seat_number, count(*) AS holder_count,
       arg_min(passenger_id, last_seq) AS first_holder,
       arg_max(passenger_id, last_seq) AS last_holder
FROM bookings
WHERE seat_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
