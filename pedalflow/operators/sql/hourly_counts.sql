, agg AS (
    SELECT d.date, d.year, d.month, d.weekday, CAST(hour(v.trip_start_ts) AS BIGINT) AS trip_hour,
           count(v.rental_id) AS trip_count, sum(v.duration) AS s, count(v.duration) AS n
    FROM valid_trips v
    JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY 1, 2, 3, 4, 5
)
SELECT date, year, month, weekday, trip_hour, CAST(trip_count AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM agg
