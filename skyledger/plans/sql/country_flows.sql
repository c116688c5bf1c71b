WITH people AS (
    SELECT flight_year, origin_country, destination_country,
           count(DISTINCT passenger_id) AS passenger_count
    FROM described_flights LEFT JOIN text_tickets USING (flight_number)
    GROUP BY ALL
), volumes AS (
    SELECT flight_year, origin_country, destination_country, count(*) AS flight_count,
           coalesce(sum(sold), 0)::BIGINT AS ticket_count
    FROM described_flights
    GROUP BY ALL
)
SELECT *,
       ticket_count / nullif(sum(ticket_count) OVER (PARTITION BY flight_year, origin_country), 0)
           AS outbound_share
FROM volumes JOIN people USING (flight_year, origin_country, destination_country)
