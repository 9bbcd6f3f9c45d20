, keys AS (SELECT DISTINCT station_id FROM stg_stations WHERE station_id IS NOT NULL),
c AS (
    SELECT 'raw' AS relation, count(*) AS n, count(*) - count(start_station_id) AS missing,
           count(CASE WHEN start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM keys) THEN 1 END) AS bad
    FROM cycle_hire_raw
    UNION ALL
    SELECT 'staged', count(*), count(*) - count(start_station_id),
           count(CASE WHEN start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM keys) THEN 1 END)
    FROM stg_trips
)
SELECT relation, CAST(n AS BIGINT) AS element_count, CAST(missing AS BIGINT) AS missing_count, CAST(bad AS BIGINT) AS unexpected_count,
       100 * CAST(bad AS DOUBLE) / nullif(n - missing, 0) AS unexpected_percent,
       bad = 0 AS success
FROM c
