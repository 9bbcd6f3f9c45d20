SELECT 'dim_stations' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_stations
UNION ALL SELECT 'dim_dates', CAST(count(*) AS BIGINT) FROM dim_dates
UNION ALL SELECT 'fact_trips', CAST(count(*) AS BIGINT) FROM fact_trips
