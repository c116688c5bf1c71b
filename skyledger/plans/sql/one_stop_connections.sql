WITH legs AS (
    SELECT DISTINCT airline, flight_year, flight_month, origin_iata, destination_iata
    FROM flights
    WHERE origin_iata <> destination_iata
), connections AS (
    SELECT airline, flight_year, flight_month, a.origin_iata, b.destination_iata,
           b.origin_iata AS via, count(*) OVER (
               PARTITION BY airline, flight_year, a.origin_iata, b.origin_iata, b.destination_iata
           ) AS via_months
    FROM legs a JOIN legs b USING (airline, flight_year, flight_month)
    WHERE a.destination_iata = b.origin_iata AND a.origin_iata <> b.destination_iata
)
SELECT airline, flight_year, origin_iata, destination_iata, count(DISTINCT via) AS stop_count,
       count(DISTINCT flight_month) AS month_count,
       first(via ORDER BY via_months DESC, via) AS best_stop
FROM connections ANTI JOIN legs USING (airline, flight_year, origin_iata, destination_iata)
GROUP BY ALL
