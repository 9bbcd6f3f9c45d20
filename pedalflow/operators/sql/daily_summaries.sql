, agg AS (
    SELECT d.date, d.year, d.month, d.weekday,
           count(v.rental_id) AS trip_count,
           sum(v.duration) AS s, count(v.duration) AS n,
           min(v.duration) AS mn, max(v.duration) AS mx
    FROM valid_trips v
    LEFT JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY d.date, d.year, d.month, d.weekday
)
SELECT date, year, month, weekday,
       CAST(trip_count AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) / 100 AS avg_duration_minutes,
       CAST(sign(mn) * ((200 * abs(mn) + 60) // 120) AS DOUBLE) / 100 AS min_duration_minutes,
       CAST(sign(mx) * ((200 * abs(mx) + 60) // 120) AS DOUBLE) / 100 AS max_duration_minutes
FROM agg
