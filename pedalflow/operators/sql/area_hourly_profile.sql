, started AS (
    SELECT CASE WHEN start_station_name LIKE '%,%'
                THEN regexp_replace(split_part(start_station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS start_area,
           trip_start, CAST(hour(trip_start_ts) AS BIGINT) AS trip_hour
    FROM valid_trips WHERE trip_start_ts IS NOT NULL
),
grid AS (SELECT a.start_area, h.trip_hour FROM (SELECT DISTINCT start_area FROM started) a, range(24) h(trip_hour))
SELECT g.start_area, g.trip_hour, count(s.trip_start) AS trip_count,
       coalesce(count(s.trip_start) / nullif(count(DISTINCT s.trip_start), 0), 0.0) AS avg_trip_count
FROM grid g LEFT JOIN started s ON g.start_area IS NOT DISTINCT FROM s.start_area AND g.trip_hour = s.trip_hour
GROUP BY 1, 2
