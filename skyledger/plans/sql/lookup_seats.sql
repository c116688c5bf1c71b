SELECT p.passenger_seq, p.passenger_id,
       CASE WHEN b.passenger_id IS NULL THEN 'N/A' ELSE b.seat_number END AS seat_number
FROM passengers p
LEFT JOIN bookings b ON b.passenger_id = p.passenger_id AND b.flight_number = 7400
