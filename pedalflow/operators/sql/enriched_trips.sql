, enriched AS (
    SELECT f.rental_id, f.trip_start_ts, f.duration, f.bike_id, f.start_station_id,
           s.station_name AS start_station_name, f.end_station_id,
           CAST(hour(f.trip_start_ts) AS BIGINT) AS trip_hour,
           CAST(isodow(f.trip_start_ts) AS BIGINT) AS weekday
    FROM fact_trips f
    LEFT JOIN dim_stations s ON s.station_id = f.start_station_id
    WHERE epoch_us(f.trip_start_ts) > 0 AND epoch_us(f.trip_start_ts) <= 2534023007999999999
)
SELECT * FROM enriched
