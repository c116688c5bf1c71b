SELECT origin_iata, destination_iata, count(*) AS flight_count, distance AS planar_degrees,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2)
       ))) AS great_circle_km,
       abs(d.lon - o.lon) > 180 AS crosses_antimeridian
FROM described_flights
JOIN current_airports o ON o.airport_iata = origin_iata
JOIN current_airports d ON d.airport_iata = destination_iata
WHERE o.lat BETWEEN -90 AND 90 AND o.lon BETWEEN -180 AND 180
  AND d.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180
GROUP BY ALL
