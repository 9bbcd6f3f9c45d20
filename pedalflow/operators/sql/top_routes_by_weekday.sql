, pairs AS (
    SELECT CAST(dayofweek(trip_start) + 1 AS BIGINT) AS weekday, start_station_id, end_station_id, count(*) AS c
    FROM valid_trips
    WHERE trip_start IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY weekday ORDER BY c DESC, start_station_id, end_station_id) AS rk
    FROM pairs
)
SELECT r.weekday, CAST(r.rk AS BIGINT) AS rank, r.start_station_id, s.station_name AS start_station_name,
       r.end_station_id, e.station_name AS end_station_name, CAST(r.c AS BIGINT) AS trip_count
FROM ranked r
LEFT JOIN dim_stations s ON s.station_id = r.start_station_id
LEFT JOIN dim_stations e ON e.station_id = r.end_station_id
WHERE r.rk <= 10
