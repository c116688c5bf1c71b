SELECT relation, key_value, count(*) AS row_count
FROM (
    SELECT 'flight_origin' AS relation, origin_iata AS key_value
    FROM flights ANTI JOIN airports ON airport_iata = origin_iata
    UNION ALL SELECT 'flight_destination', destination_iata
    FROM flights ANTI JOIN airports ON airport_iata = destination_iata
    UNION ALL SELECT 'flight_aircraft', aircraft_id
    FROM flights ANTI JOIN aircrafts USING (aircraft_id)
    UNION ALL SELECT 'flight_tickets', flight_number
    FROM flights ANTI JOIN text_tickets USING (flight_number)
    UNION ALL SELECT 'ticket_flight', flight_number
    FROM text_tickets ANTI JOIN flights USING (flight_number)
    UNION ALL SELECT 'ticket_passenger', passenger_id
    FROM tickets ANTI JOIN passengers USING (passenger_id)
)
GROUP BY ALL
