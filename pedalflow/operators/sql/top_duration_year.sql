SELECT year, avg(duration_min) AS avg_duration_min
FROM a_buckets GROUP BY year ORDER BY avg_duration_min DESC, year LIMIT 1
