, c AS (
    SELECT count(*) AS n, count(*) - count(duration) AS missing,
           count(CASE WHEN duration < 0 OR duration > 86400 THEN 1 END) AS bad
    FROM cycle_hire_raw
)
SELECT CAST(n AS BIGINT) AS element_count, CAST(missing AS BIGINT) AS missing_count, CAST(bad AS BIGINT) AS unexpected_count,
       100 * CAST(bad AS DOUBLE) / nullif(n - missing, 0) AS unexpected_percent,
       (n - missing = 0 OR CAST(n - missing - bad AS DOUBLE) / (n - missing) >= 0.995) AS success
FROM c
