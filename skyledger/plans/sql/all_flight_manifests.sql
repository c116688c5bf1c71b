SELECT flight_number, position, passenger_seq, passenger_id, last_name, age, seat_number
FROM manifests
