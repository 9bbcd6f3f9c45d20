SELECT 'year' AS grain, CAST(year AS VARCHAR) AS period, year AS sort_key
FROM (SELECT DISTINCT year FROM a_buckets WHERE year IS NOT NULL)
UNION ALL
SELECT 'month' AS grain, printf('%04d-%02d', year, month) AS period, year * 100 + month AS sort_key
FROM (SELECT DISTINCT year, month FROM a_routes WHERE year IS NOT NULL AND month IS NOT NULL)
