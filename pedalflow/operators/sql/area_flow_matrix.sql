, areas AS (
    SELECT CASE WHEN start_station_name LIKE '%,%'
                THEN regexp_replace(split_part(start_station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS start_area,
           CASE WHEN end_station_name LIKE '%,%'
                THEN regexp_replace(split_part(end_station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS end_area,
           duration
    FROM valid_trips
),
agg AS (SELECT start_area, end_area, count(*) AS c, sum(duration) AS s FROM areas GROUP BY 1, 2)
SELECT start_area, end_area, CAST(c AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * c) // (120 * c)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM agg
