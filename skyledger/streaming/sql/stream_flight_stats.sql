SELECT flight_number, count(*) AS passenger_count, any_value(rounded_age) AS age,
       max(ticket_seq) AS last_ticket_seq
FROM tickets LEFT JOIN mean_ages USING (flight_number)
WHERE flight_number IS NOT NULL
GROUP BY flight_number
