WITH owners AS (
    SELECT ticket_seq, flight_number, coalesce(
               min(month_no) FILTER (month_no >= year(issued_at) * 12 + month(issued_at)),
               max(month_no)) AS month_no
    FROM text_tickets JOIN dated_flights USING (flight_number)
    GROUP BY ticket_seq, flight_number
)
SELECT flight_year, flight_month, flight_number, coalesce(sold, 0) AS pooled_count,
       count(ticket_seq) AS own_count
FROM (SELECT DISTINCT flight_year, flight_month, month_no, flight_number, sold FROM dated_flights)
LEFT JOIN owners USING (flight_number, month_no)
WHERE flight_number IS NOT NULL
GROUP BY ALL
