WITH months AS (
    SELECT airline, origin_iata, destination_iata, month_no,
           flight_year || '-' || flight_month AS period, count(*) AS flown
    FROM dated_flights
    WHERE airline IS NOT NULL AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, month_no - 1 - lag(month_no) OVER (
        PARTITION BY airline, origin_iata, destination_iata ORDER BY month_no) AS gap
    FROM months
), spells AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (
        PARTITION BY airline, origin_iata, destination_iata ORDER BY month_no) AS spell
    FROM gaps
)
SELECT airline, origin_iata, destination_iata,
       min(period) AS first_month, max(period) AS last_month,
       count(*) AS month_count, sum(flown)::BIGINT AS flight_count,
       arg_min_null(gap, month_no) AS months_paused
FROM spells
GROUP BY airline, origin_iata, destination_iata, spell
