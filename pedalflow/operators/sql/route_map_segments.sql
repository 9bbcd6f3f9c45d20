, pairs AS (
    SELECT start_station_id, end_station_id, sum(trip_count) AS c
    FROM a_recent
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY c DESC, start_station_id, end_station_id) AS rk
    FROM pairs QUALIFY rk <= 50
)
SELECT CAST(r.rk AS BIGINT) AS rank, r.start_station_id, r.end_station_id, CAST(r.c AS BIGINT) AS trip_count,
       s.latitude AS start_latitude, s.longitude AS start_longitude,
       e.latitude AS end_latitude, e.longitude AS end_longitude
FROM ranked r
LEFT JOIN dim_stations s ON s.station_id = r.start_station_id
LEFT JOIN dim_stations e ON e.station_id = r.end_station_id
