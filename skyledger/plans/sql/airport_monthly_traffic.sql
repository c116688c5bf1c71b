WITH months AS (
    SELECT airport_iata, flight_year, flight_month, month_no,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
           coalesce(sum(sold), 0)::BIGINT AS ticket_count
    FROM (
        SELECT *, origin_iata AS airport_iata, true AS leaves FROM dated_flights
        UNION ALL SELECT *, destination_iata, false FROM dated_flights
    )
    WHERE airport_iata IS NOT NULL
    GROUP BY ALL
)
SELECT m.* EXCLUDE (month_no),
       max(e.ticket_count) FILTER (e.month_no = m.month_no - 12) AS tickets_year_before,
       sum(e.ticket_count) FILTER (e.month_no > m.month_no - 12)::BIGINT AS tickets_12_months
FROM months m
JOIN months e
    ON e.airport_iata = m.airport_iata AND e.month_no BETWEEN m.month_no - 12 AND m.month_no
GROUP BY ALL
