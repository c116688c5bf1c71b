SELECT flight_year, flight_month, flight_number,
       origin_iata, destination_iata, airline, aircraft_id,
       concat_ws(',',
           if(regexp_full_match(flight_number, '[1-9][0-9]*'), NULL, 'bad_number'),
           if(origin_iata IN (SELECT airport_iata FROM airports), NULL, 'unknown_origin'),
           if(destination_iata IN (SELECT airport_iata FROM airports), NULL, 'unknown_destination'),
           if(origin_iata = destination_iata, 'same_airport', NULL),
           if(airline <> '', NULL, 'no_airline'),
           if(aircraft_id IN (SELECT aircraft_id FROM aircrafts), NULL, 'unknown_aircraft'),
           if(count(flight_number) OVER same_key > 1, 'repeated_key', NULL)) AS reasons
FROM flights
WINDOW same_key AS (PARTITION BY flight_year, flight_month, flight_number)
QUALIFY reasons <> ''
