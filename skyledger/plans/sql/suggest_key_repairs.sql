WITH used AS (
    SELECT unnest(['airport', 'airport', 'aircraft', 'flight_number', 'airline']) AS key_kind,
           unnest([origin_iata, destination_iata, aircraft_id, flight_number, airline]) AS key_value
    FROM flights
), known AS (
    SELECT 'airport' AS key_kind, airport_iata AS spelling FROM airports
    UNION SELECT 'aircraft', aircraft_id FROM aircrafts
    UNION SELECT 'flight_number', flight_number FROM text_tickets
    UNION SELECT 'airline', first(airline ORDER BY flown DESC, airline)
    FROM (SELECT airline, count(*) AS flown FROM flights GROUP BY airline)
    GROUP BY upper(ltrim(trim(airline, ' '), '0'))
)
SELECT u.key_kind, key_value, min(spelling) AS suggested_value, count(*) AS row_count
FROM used u
JOIN known k ON k.key_kind = u.key_kind
    AND upper(ltrim(trim(spelling, ' '), '0')) = upper(ltrim(trim(key_value, ' '), '0'))
GROUP BY ALL
HAVING count(DISTINCT spelling) = 1 AND suggested_value <> key_value
