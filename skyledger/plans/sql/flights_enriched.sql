SELECT f.flight_number AS flightNumber, f.origin_iata AS originIATA,
       f.destination_iata AS destinationIATA, f.airline, f.aircraft_id AS aircraftID,
       f.flight_year AS year, f.flight_month AS month, m.rounded_age AS age,
       c.sold AS passengerCount, a.aircraft_name AS name_x, a.aircraft_type AS aircraftType,
       o.airport_name AS name_y, o.city AS originCity, o.country AS country_x,
       o.lat AS originLat, o.lon AS originLon,
       d.airport_name AS name, d.city AS destinationCity, d.country AS country_y,
       d.lat AS destinationLat, d.lon AS destinationLon,
       sqrt(pow(d.lat - o.lat, 2) + pow(d.lon - o.lon, 2)) AS distance
FROM flights f
LEFT JOIN mean_ages m ON m.flight_number::VARCHAR = f.flight_number
LEFT JOIN ticket_counts c ON c.flight_number = f.flight_number
LEFT JOIN aircrafts a ON a.aircraft_id = f.aircraft_id
LEFT JOIN airports o ON o.airport_iata = f.origin_iata
LEFT JOIN airports d ON d.airport_iata = f.destination_iata
