WITH records AS (
    SELECT 'airports' AS dimension, airport_iata AS key_value, count(*) AS record_count,
           count(DISTINCT (airport_name, city, country, lat, lon)) AS variant_count
    FROM airports GROUP BY airport_iata
    UNION ALL
    SELECT 'aircrafts', aircraft_id, count(*), count(DISTINCT (aircraft_name, aircraft_type))
    FROM aircrafts GROUP BY aircraft_id
    UNION ALL
    SELECT 'passengers', passenger_id, count(*), count(DISTINCT (first_name, last_name, birth_date))
    FROM passengers GROUP BY passenger_id
), uses AS (
    SELECT 'airports' AS dimension, unnest([origin_iata, destination_iata]) AS used FROM flights
    UNION ALL SELECT 'aircrafts', aircraft_id FROM flights
    UNION ALL SELECT 'passengers', passenger_id FROM tickets
)
SELECT r.*, count(used) AS reference_count, count(used) * (record_count - 1) AS extra_matches
FROM records r LEFT JOIN uses u ON u.dimension = r.dimension AND used = key_value
WHERE key_value IS NOT NULL AND record_count > 1
GROUP BY r.dimension, key_value, record_count, variant_count
