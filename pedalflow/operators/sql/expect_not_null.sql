, cols AS (
    SELECT 'rental_id' AS "column", 1.0 AS mostly, count(*) AS n, count(*) - count(rental_id) AS nulls FROM cycle_hire_raw
    UNION ALL SELECT 'start_date', 1.0, count(*), count(*) - count(start_date) FROM cycle_hire_raw
    UNION ALL SELECT 'end_date', 1.0, count(*), count(*) - count(end_date) FROM cycle_hire_raw
    UNION ALL SELECT 'duration', 1.0, count(*), count(*) - count(duration) FROM cycle_hire_raw
    UNION ALL SELECT 'bike_id', 1.0, count(*), count(*) - count(bike_id) FROM cycle_hire_raw
    UNION ALL SELECT 'start_station_id', 0.98, count(*), count(*) - count(start_station_id) FROM cycle_hire_raw
    UNION ALL SELECT 'start_station_name', 1.0, count(*), count(*) - count(start_station_name) FROM cycle_hire_raw
    UNION ALL SELECT 'end_station_id', 0.98, count(*), count(*) - count(end_station_id) FROM cycle_hire_raw
    UNION ALL SELECT 'end_station_name', 1.0, count(*), count(*) - count(end_station_name) FROM cycle_hire_raw
)
SELECT "column", CAST(mostly AS DOUBLE) AS mostly, CAST(n AS BIGINT) AS element_count, CAST(nulls AS BIGINT) AS null_count,
       100 * CAST(nulls AS DOUBLE) / nullif(n, 0) AS null_percent,
       (n = 0 OR CAST(n - nulls AS DOUBLE) / n >= mostly) AS success
FROM cols
