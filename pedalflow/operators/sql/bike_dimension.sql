SELECT bike_id, CAST(count(*) AS BIGINT) AS trips, min(trip_start_ts) AS first_trip_ts,
       max(trip_start_ts) AS last_trip_ts, CAST(sum(duration) AS BIGINT) AS total_duration_seconds
FROM fact_trips
WHERE bike_id IS NOT NULL
GROUP BY bike_id
