, means AS (
    SELECT CAST(quarter(date) AS BIGINT) AS quarter, trip_hour, avg(trip_count) AS a
    FROM a_hourly GROUP BY 1, 2
),
grid AS (
    SELECT q AS quarter, h AS trip_hour FROM range(1, 5) t(q), range(0, 24) u(h)
)
SELECT g.quarter, g.trip_hour, coalesce(m.a, 0.0) AS avg_trip_count
FROM grid g LEFT JOIN means m ON m.quarter = g.quarter AND m.trip_hour = g.trip_hour
