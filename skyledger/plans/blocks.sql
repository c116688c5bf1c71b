-- The named steps that every statement in the sql folders may use.
WITH birth_parts AS (
    SELECT *, regexp_extract(
        lower(birth_date),
        '^( \d|\d{1,2})[[:space:]]+de[[:space:]]+([a-z]+)[[:space:]]+de[[:space:]]+(\d{4})$',
        ['d', 'm', 'y']) AS part
    FROM passengers
), born_passengers AS (
    SELECT * EXCLUDE (part), CASE WHEN part.y > '0000' THEN try_cast(
        part.y || '-' || list_position(
            ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
             'septiembre', 'octubre', 'noviembre', 'diciembre'], part.m
        ) || '-' || trim(part.d) AS DATE) END AS born
    FROM birth_parts
), aged_passengers AS (
    SELECT *, 2024 - year(born) - (month(born) * 100 + day(born) > 615)::BIGINT AS age
    FROM born_passengers
), current_passengers AS (
    SELECT * FROM aged_passengers WHERE passenger_id IS NOT NULL
    QUALIFY passenger_seq = max(passenger_seq) OVER (PARTITION BY passenger_id)
), named_passengers AS (
    SELECT *,
           trim(lower(strip_accents(first_name)), ' ') AS first_folded,
           trim(lower(strip_accents(last_name)), ' ') AS last_folded
    FROM born_passengers
    WHERE born IS NOT NULL AND first_folded <> '' AND last_folded <> ''
), current_airports AS (
    SELECT * FROM airports WHERE airport_iata IS NOT NULL
    QUALIFY airport_seq = max(airport_seq) OVER (PARTITION BY airport_iata)
), current_aircrafts AS (
    SELECT * FROM aircrafts WHERE aircraft_id IS NOT NULL
    QUALIFY aircraft_seq = max(aircraft_seq) OVER (PARTITION BY aircraft_id)
), text_tickets AS (
    SELECT * REPLACE (flight_number::VARCHAR AS flight_number) FROM tickets
), ticket_counts AS (
    SELECT flight_number, count(*) AS sold FROM text_tickets GROUP BY ALL
), mean_ages AS (
    SELECT flight_number, count(age) AS age_count, avg(age) AS mean_age,
           round_even(avg(age), 0)::BIGINT AS rounded_age
    FROM tickets JOIN aged_passengers USING (passenger_id)
    GROUP BY flight_number
), described_flights AS (
    SELECT f.*, c.sold, o.country AS origin_country, d.country AS destination_country,
           sqrt(pow(d.lat - o.lat, 2) + pow(d.lon - o.lon, 2)) AS distance
    FROM flights f
    LEFT JOIN ticket_counts c USING (flight_number)
    LEFT JOIN current_airports o ON o.airport_iata = f.origin_iata
    LEFT JOIN current_airports d ON d.airport_iata = f.destination_iata
), dated_flights AS (
    SELECT *, try_cast(flight_year AS BIGINT) * 12 + try_cast(flight_month AS BIGINT) AS month_no
    FROM described_flights
    WHERE regexp_full_match(flight_year, '[0-9]{4}')
      AND regexp_full_match(flight_month, '0[1-9]|1[0-2]')
), bookings AS (
    SELECT flight_number, passenger_id, arg_max_null(seat_number, ticket_seq) AS seat_number,
           max(ticket_seq) AS last_seq, count(*) AS ticket_count
    FROM tickets
    WHERE flight_number IS NOT NULL AND passenger_id IS NOT NULL
    GROUP BY flight_number, passenger_id
), manifests AS (
    SELECT b.flight_number, b.seat_number, p.*, row_number() OVER (
        PARTITION BY b.flight_number ORDER BY p.last_name NULLS LAST, p.passenger_seq) AS position
    FROM bookings b JOIN aged_passengers p USING (passenger_id)
)
