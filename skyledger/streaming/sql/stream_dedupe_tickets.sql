SELECT DISTINCT flight_number, passenger_id, seat_number, cabin, issued_at FROM tickets
