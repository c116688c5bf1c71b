SELECT CASE grouping(airline, flight_year, flight_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'airline' ELSE 'total' END AS level,
       airline, flight_year, flight_month, count(*) AS flight_count,
       count(DISTINCT (origin_iata, destination_iata))
           FILTER (origin_iata IS NOT NULL AND destination_iata IS NOT NULL) AS route_count,
       coalesce(sum(sold), 0)::BIGINT AS ticket_count, sum(distance) AS total_distance
FROM described_flights
GROUP BY ROLLUP (airline, flight_year, flight_month)
HAVING count(*) > 0
