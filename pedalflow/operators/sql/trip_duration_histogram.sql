SELECT d.year, d.month, CAST(hour(v.trip_start_ts) AS BIGINT) AS trip_hour,
       CAST(sign(v.duration) * ((2 * abs(v.duration) + 60) // 120) AS BIGINT) AS duration_minutes_bin,
       CAST(count(*) AS BIGINT) AS trip_count
FROM valid_trips v
JOIN dim_dates d ON d.date = v.trip_start
GROUP BY 1, 2, 3, 4
