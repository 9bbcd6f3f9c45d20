SELECT 'cycle_hire_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cycle_hire_raw
UNION ALL
SELECT 'cycle_stations_raw', CAST(count(*) AS BIGINT) FROM cycle_stations_raw
