, at_hour AS (
    SELECT start_station_name AS s, end_station_name AS e, sum(trip_count) AS c
    FROM a_routes
    WHERE trip_hour = 8 AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    GROUP BY 1, 2
),
o AS (SELECT s FROM at_hour GROUP BY s ORDER BY sum(c) DESC, s LIMIT 10),
d AS (SELECT e FROM at_hour GROUP BY e ORDER BY sum(c) DESC, e LIMIT 10),
kept AS (SELECT * FROM at_hour WHERE s IN (SELECT s FROM o) AND e IN (SELECT e FROM d))
SELECT ss.s AS start_station_name, ee.e AS end_station_name, CAST(coalesce(k.c, 0) AS BIGINT) AS trip_count
FROM (SELECT DISTINCT s FROM kept) ss
CROSS JOIN (SELECT DISTINCT e FROM kept) ee
LEFT JOIN kept k ON k.s = ss.s AND k.e = ee.e
