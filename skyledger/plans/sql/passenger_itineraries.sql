SELECT passenger_id, row_number() OVER journey AS leg_no,
       flight_year, flight_month, flight_number, origin_iata, destination_iata,
       month_no - lag(month_no) OVER journey AS months_since_previous,
       origin_iata = lag(destination_iata) OVER journey AS continues
FROM (
    SELECT DISTINCT passenger_id, flight_year, flight_month, month_no, flight_number,
           origin_iata, destination_iata
    FROM dated_flights JOIN text_tickets USING (flight_number)
    WHERE passenger_id IS NOT NULL AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
)
WINDOW journey AS (
    PARTITION BY passenger_id
    ORDER BY flight_year, flight_month, flight_number, origin_iata, destination_iata)
