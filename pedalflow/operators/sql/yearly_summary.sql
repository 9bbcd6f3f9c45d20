SELECT year, CAST(sum(trip_count) AS BIGINT) AS total_trips, avg(avg_duration_minutes) AS avg_duration_minutes
FROM a_daily WHERE year IS NOT NULL GROUP BY year
