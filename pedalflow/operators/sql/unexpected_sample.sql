, keys AS (SELECT DISTINCT station_id FROM stg_stations WHERE station_id IS NOT NULL),
bad_duration AS (
    SELECT duration AS value FROM cycle_hire_raw
    WHERE duration IS NOT NULL AND (duration < 0 OR duration > 86400)
    ORDER BY value LIMIT 20
),
bad_ids AS (
    SELECT start_station_id AS value FROM cycle_hire_raw
    WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM keys)
    ORDER BY value LIMIT 20
)
SELECT 'expect_column_values_to_be_between' AS check, value, CAST(count(*) AS BIGINT) AS count FROM bad_duration GROUP BY value
UNION ALL
SELECT 'expect_column_values_to_be_in_set', value, CAST(count(*) AS BIGINT) FROM bad_ids GROUP BY value
