WITH cells AS (
    SELECT 'flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airports)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'aircrafts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM aircrafts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'passengers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, NOT regexp_matches(
        table_name || '.' || column_name, '(_seq|_at|\.lat|\.lon|tickets\.flight_number)$'
    ) AS is_text
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') <> '' AND regexp_matches(cell, '^ | $')), NULL)
           AS padded_count,
       if(is_text, max(length(cell)), NULL) AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
