SELECT trip_hour, avg(duration_min) AS avg_duration_min FROM a_buckets GROUP BY trip_hour
