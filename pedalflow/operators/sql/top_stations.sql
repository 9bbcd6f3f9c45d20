, agg AS (
    SELECT s.station_id, s.station_name, s.latitude, s.longitude, s.docks_count, d.year, d.month,
           count(CASE WHEN v.start_station_id = s.station_id THEN 1 END) AS trips_started,
           count(CASE WHEN v.end_station_id = s.station_id THEN 1 END) AS trips_ended,
           sum(CASE WHEN v.start_station_id = s.station_id THEN v.duration END) AS s_from,
           sum(CASE WHEN v.end_station_id = s.station_id THEN v.duration END) AS s_to
    FROM dim_stations s
    JOIN valid_trips v ON v.start_station_id = s.station_id OR v.end_station_id = s.station_id
    JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY s.station_id, s.station_name, s.latitude, s.longitude, s.docks_count, d.year, d.month
)
SELECT station_id, station_name,
       CASE WHEN station_name LIKE '%,%'
            THEN regexp_replace(split_part(station_name, ',', 2), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS station_area,
       latitude, longitude, docks_count, year, month,
       CAST(trips_started AS BIGINT) AS trips_started,
       CAST(trips_ended AS BIGINT) AS trips_ended,
       CAST(sign(s_from) * ((200 * abs(s_from) + 60 * trips_started) // nullif(120 * trips_started, 0)) AS DOUBLE) / 100 AS avg_duration_from_station,
       CAST(sign(s_to) * ((200 * abs(s_to) + 60 * trips_ended) // nullif(120 * trips_ended, 0)) AS DOUBLE) / 100 AS avg_duration_to_station
FROM agg
