SELECT a.station_area AS top_area,
       CAST(a.total AS BIGINT) AS top_area_trips,
       100 * CAST(a.total AS DOUBLE) / (SELECT sum(total) FROM a_areas) AS top_area_share_pct,
       (SELECT CAST(count(DISTINCT station_name) AS BIGINT) FROM a_top) AS station_count,
       (SELECT CAST(count(DISTINCT station_area) AS BIGINT) FROM a_top) AS area_count
FROM a_areas a
ORDER BY a.total DESC, a.station_area
LIMIT 1
