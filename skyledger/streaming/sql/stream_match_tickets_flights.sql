SELECT ticket_seq, passenger_id, flight_number, flight_year, flight_month, airline
FROM text_tickets JOIN flights USING (flight_number)
WHERE loaded_at BETWEEN issued_at AND issued_at + INTERVAL 365 DAYS
