SELECT airline, flight_year, row_number() OVER (
           PARTITION BY airline, flight_year ORDER BY ticket_count DESC, airport_a, airport_b
       )::INT AS position, airport_a, airport_b, flight_count, ticket_count
FROM (
    SELECT airline, flight_year, least(origin_iata, destination_iata) AS airport_a,
           greatest(origin_iata, destination_iata) AS airport_b, count(*) AS flight_count,
           coalesce(sum(sold), 0)::BIGINT AS ticket_count
    FROM described_flights
    WHERE airline IS NOT NULL AND origin_iata <> destination_iata
    GROUP BY ALL
)
QUALIFY position <= 5
