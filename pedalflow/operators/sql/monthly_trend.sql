, monthly AS (
    SELECT year, month, sum(trip_count) AS trip_count
    FROM a_daily WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
),
last_years AS (
    SELECT DISTINCT year FROM monthly ORDER BY year DESC LIMIT 5
)
SELECT year, month, CAST(trip_count AS BIGINT) AS trip_count,
       avg(trip_count) OVER (PARTITION BY year) AS monthly_avg,
       make_date(year, month, 1) AS period
FROM monthly
WHERE year IN (SELECT year FROM last_years)
