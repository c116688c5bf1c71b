WITH RECURSIVE links AS (
    SELECT DISTINCT airline, flight_year, unnest([origin_iata, destination_iata]) AS here,
           unnest([destination_iata, origin_iata]) AS there
    FROM flights
    WHERE airline IS NOT NULL AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
), reach AS (
    SELECT airline, flight_year, here AS airport_iata, here FROM links
    UNION
    SELECT airline, flight_year, airport_iata, there
    FROM reach JOIN links USING (airline, flight_year, here)
)
SELECT airline, flight_year, airport_iata, min(here) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
