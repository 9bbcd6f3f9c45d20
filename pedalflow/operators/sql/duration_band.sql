, banded AS (
    SELECT d.year, d.month,
           CASE WHEN v.duration < 300 THEN 'Under 5 min'
                WHEN v.duration BETWEEN 300 AND 900 THEN '5-15 min'
                WHEN v.duration BETWEEN 901 AND 1800 THEN '15-30 min'
                WHEN v.duration BETWEEN 1801 AND 2700 THEN '30-45 min'
                WHEN v.duration BETWEEN 2701 AND 3600 THEN '45-60 min'
                ELSE 'Over 60 min' END AS duration_band,
           v.duration
    FROM valid_trips v
    JOIN dim_dates d ON d.date = v.trip_start
),
agg AS (
    SELECT year, month, duration_band, count(*) AS trip_count, sum(duration) AS s,
           sum(count(*)) OVER (PARTITION BY year, month) AS month_total
    FROM banded
    GROUP BY 1, 2, 3
)
SELECT year, month, duration_band, CAST(trip_count AS BIGINT) AS trip_count,
       CAST((20000 * trip_count + month_total) // (2 * month_total) AS DOUBLE) / 100 AS pct_of_total,
       CAST(sign(s) * ((200 * abs(s) + 60 * trip_count) // (120 * trip_count)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM agg
