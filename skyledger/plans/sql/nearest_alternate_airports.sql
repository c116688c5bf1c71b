WITH served AS (
    SELECT DISTINCT airline, flight_year, airport_iata, lat, lon
    FROM (SELECT *, unnest([origin_iata, destination_iata]) AS airport_iata FROM flights)
    JOIN current_airports USING (airport_iata)
    WHERE isfinite(lat) AND isfinite(lon)
), pairs AS (
    SELECT airline, flight_year, a.airport_iata, b.airport_iata AS alternate_iata,
           sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) AS distance
    FROM served a JOIN served b USING (airline, flight_year)
    WHERE a.airport_iata <> b.airport_iata
)
SELECT airline, flight_year, airport_iata, row_number() OVER (
           PARTITION BY airline, flight_year, airport_iata ORDER BY distance, alternate_iata
       )::INT AS position, alternate_iata, distance
FROM pairs
QUALIFY position <= 3
