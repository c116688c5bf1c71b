SELECT flight_number, ticket_count, distinct_passengers, unmatched_tickets,
       coalesce(age_count, 0) AS age_count, mean_age, rounded_age AS age
FROM (
    SELECT flight_number, count(*) AS ticket_count,
           count(DISTINCT passenger_id) AS distinct_passengers,
           count(*) - count(passenger_seq) AS unmatched_tickets
    FROM tickets LEFT JOIN current_passengers USING (passenger_id)
    WHERE flight_number IS NOT NULL
    GROUP BY flight_number
) LEFT JOIN mean_ages USING (flight_number)
