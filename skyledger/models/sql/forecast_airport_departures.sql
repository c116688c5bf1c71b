-- The trend is fitted on what remains of the zero-filled series once each month's mean is removed.
WITH departed AS (
    SELECT origin_iata AS airport_iata, (month_no - 1) // 12 AS y, (month_no - 1) % 12 + 1 AS m,
           count(*) AS flown
    FROM dated_flights
    WHERE origin_iata IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT airport_iata, y, m, coalesce(flown, 0) AS flown,
           avg(coalesce(flown, 0)) OVER (PARTITION BY airport_iata, m) AS usual,
           avg(y) OVER () AS middle, max(y) OVER () + 1 AS next_year
    FROM (SELECT DISTINCT airport_iata FROM departed)
    CROSS JOIN (SELECT unnest(generate_series(min(y), max(y))) AS y FROM departed)
    CROSS JOIN (SELECT unnest(generate_series(1, 12)) AS m)
    LEFT JOIN departed USING (airport_iata, y, m)
), trends AS (
    SELECT airport_iata, if(min(y) = max(y), 0, regr_slope(flown - usual, y)) AS trend
    FROM series
    GROUP BY airport_iata
)
SELECT DISTINCT airport_iata, next_year::INT AS forecast_year, m::INT AS forecast_month,
       round(usual + trend * (next_year - middle), 6) AS departures
FROM series JOIN trends USING (airport_iata)
