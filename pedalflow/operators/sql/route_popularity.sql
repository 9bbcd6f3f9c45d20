, latest AS (
    SELECT max(trip_start) AS m FROM fact_trips
),
agg AS (
    SELECT d.year, d.month, d.day, CAST(hour(v.trip_start_ts) AS BIGINT) AS trip_hour,
           v.start_station_id, v.start_station_name,
           CASE WHEN v.start_station_name LIKE '%,%'
                THEN regexp_replace(split_part(v.start_station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS start_station_area,
           v.end_station_id, v.end_station_name,
           CASE WHEN v.end_station_name LIKE '%,%'
                THEN regexp_replace(split_part(v.end_station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS end_station_area,
           count(*) AS trip_count, sum(v.duration) AS s, count(v.duration) AS n
    FROM valid_trips v
    JOIN dim_dates d ON d.date = v.trip_start
    WHERE v.trip_start >= (SELECT CAST(m - INTERVAL 12 MONTH AS DATE) FROM latest)
    GROUP BY ALL
)
SELECT year, month, day, trip_hour, start_station_id, start_station_name, start_station_area,
       end_station_id, end_station_name, end_station_area,
       CAST(trip_count AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM agg
