WITH cells AS (
    SELECT 'weather_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_data)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'issued_forecasts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM issued_forecasts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'weather_data' AS table_name, column_name, column_type, row_number() OVER () AS place
    FROM (DESCRIBE weather_data)
    UNION ALL
    SELECT 'issued_forecasts', column_name, column_type, row_number() OVER () FROM (DESCRIBE issued_forecasts)
)
SELECT table_name, column_name, place::INT AS column_no,
       CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type,
       count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (column_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE))) AS nan_count,
       count(*) FILTER (column_type = 'DOUBLE' AND try_cast(cell AS DOUBLE) <= -900) AS fill_count
FROM cells JOIN declared USING (table_name, column_name)
GROUP BY ALL
