SELECT flight_number, passenger_id, seat_number, last_seq AS ticket_seq, ticket_count FROM bookings
