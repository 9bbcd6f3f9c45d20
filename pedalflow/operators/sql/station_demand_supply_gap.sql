, agg AS (
    SELECT d.year, d.month, s.station_id, s.station_name, s.docks_count,
           CAST(count(CASE WHEN v.start_station_id = s.station_id THEN 1 END) AS BIGINT) AS trips_started,
           CAST(count(CASE WHEN v.end_station_id = s.station_id THEN 1 END) AS BIGINT) AS trips_ended
    FROM dim_stations s
    JOIN valid_trips v ON v.start_station_id = s.station_id OR v.end_station_id = s.station_id
    JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY d.year, d.month, s.station_id, s.station_name, s.docks_count
)
SELECT year, month, station_id, station_name, trips_started, trips_ended,
       trips_ended - trips_started AS net_inflow,
       CAST(sign(trips_ended - trips_started)
            * ((200 * abs(trips_ended - trips_started) + docks_count) // nullif(2 * docks_count, 0)) AS DOUBLE) / 100
           AS inflow_ratio_per_dock
FROM agg
