, years AS (SELECT count(DISTINCT year) AS n FROM a_top)
SELECT s.station_name,
       CAST(coalesce(t.total_trips, 0) AS BIGINT) AS total_trips,
       CAST(coalesce(t.total_trips, 0) AS DOUBLE) / (y.n * 365) AS avg_daily_trips
FROM dim_stations s
CROSS JOIN years y
LEFT JOIN a_totals t ON t.station_name = s.station_name
WHERE s.docks_count > 0
ORDER BY avg_daily_trips DESC, s.station_name
LIMIT 1
