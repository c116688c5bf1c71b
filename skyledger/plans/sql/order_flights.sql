SELECT row_number() OVER (ORDER BY flight_year, flight_month, flight_number NULLS LAST) AS position,
       flight_year, flight_month, flight_number
FROM flights
