SELECT CAST(count(duration_min) AS BIGINT) AS bucket_count,
       min(duration_min) AS min,
       quantile_cont(duration_min, 0.25) AS q1,
       quantile_cont(duration_min, 0.5) AS median,
       quantile_cont(duration_min, 0.75) AS q3,
       max(duration_min) AS max,
       avg(duration_min) AS mean
FROM a_buckets
