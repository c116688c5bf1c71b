SELECT row_number() OVER (ORDER BY ticket_seq) AS position, flight_number AS flightNumber,
       passenger_id AS passengerID, seat_number AS seatNumber, cabin, issued_at AS issuedAt
FROM tickets
WHERE flight_number = 7400
