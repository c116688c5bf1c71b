SELECT position, passenger_id AS passengerID, first_name AS firstName, last_name AS lastName,
       birth_date AS birthDate, age, seat_number AS seatNumber
FROM manifests
WHERE flight_number = 7400
