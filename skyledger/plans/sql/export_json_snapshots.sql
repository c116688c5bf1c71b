WITH cells AS (
    SELECT 'airports' AS snapshot,
           unnest(['airportIATA', 'name', 'city', 'country', 'lat', 'lon']) AS field,
           unnest([airport_iata, airport_name, city, country,
                   (round(lat, 10) + 0)::VARCHAR, (round(lon, 10) + 0)::VARCHAR]) AS cell
    FROM airports
    UNION ALL
    SELECT 'aircrafts', unnest(['aircraftID', 'name', 'aircraftType']),
           unnest([aircraft_id, aircraft_name, aircraft_type])
    FROM aircrafts
    UNION ALL
    SELECT 'passengers', unnest(['passengerID', 'firstName', 'lastName', 'birthDate']),
           unnest([passenger_id, first_name, last_name, birth_date])
    FROM passengers
    UNION ALL
    SELECT 'tickets', unnest(['flightNumber', 'passengerID', 'seatNumber', 'cabin', 'issuedAt']),
           unnest([flight_number, passenger_id, seat_number, cabin, issued_at::VARCHAR])
    FROM text_tickets
)
SELECT snapshot, field, true AS present, count(*) AS record_count,
       count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY snapshot, field
UNION ALL SELECT 'flights', NULL, false, NULL, NULL, NULL
