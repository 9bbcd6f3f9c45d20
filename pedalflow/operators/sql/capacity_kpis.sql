SELECT CAST(count(DISTINCT station_name) AS BIGINT) AS total_stations,
       CAST(sum(docks_count) AS BIGINT) AS total_docks,
       avg(docks_count) AS avg_docks_per_station
FROM dim_stations
WHERE docks_count > 0
