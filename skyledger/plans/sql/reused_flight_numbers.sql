SELECT flight_number, count(*) AS flight_count, count(DISTINCT period) AS month_count,
       min(period) AS first_month, max(period) AS last_month,
       count(DISTINCT airline) AS airline_count, coalesce(max(sold), 0) AS ticket_count,
       coalesce(max(sold), 0) * (count(*) - 1) AS overcount
FROM (SELECT *, flight_year || '-' || flight_month AS period FROM described_flights)
WHERE flight_number IS NOT NULL
GROUP BY flight_number
HAVING count(*) > 1
