, current AS (
    SELECT * FROM cycle_hire_feed
    WHERE rental_id IS NOT NULL AND start_date IS NOT NULL AND (duration IS NULL OR duration >= 0)
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY exported_at DESC) = 1
),
agg AS (
    SELECT CAST(make_timestamp(start_date) AS DATE) AS date, count(*) AS n, sum(duration) AS s
    FROM current WHERE duration BETWEEN 60 AND 14400 GROUP BY 1
)
SELECT date, CAST(n AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM agg
