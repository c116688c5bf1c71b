SELECT issued_at::DATE AS issue_date, airline, count(*) AS ticket_count,
       count(*) - count(seat_number) AS unseated_count
FROM text_tickets
LEFT JOIN (SELECT DISTINCT flight_number, airline FROM flights WHERE airline IS NOT NULL)
    USING (flight_number)
WHERE issued_at IS NOT NULL
GROUP BY ALL
