, months AS (
    SELECT year, count(DISTINCT month) AS n FROM a_daily WHERE year IS NOT NULL GROUP BY year
)
SELECT coalesce(max(CASE WHEN n = 12 THEN year END), min(year)) AS year
FROM months
HAVING count(*) > 0
