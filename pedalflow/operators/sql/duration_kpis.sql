, full_y AS (
    SELECT max(year) AS y FROM (SELECT year FROM a_buckets GROUP BY year HAVING count(DISTINCT month) = 12)
),
k AS (
    SELECT
        100 * CAST(count(*) FILTER (WHERE duration_min <= 30) AS DOUBLE) / nullif(count(*), 0) AS pct_le_30,
        (SELECT y FROM full_y) AS kpi_year,
        100 * CAST(count(*) FILTER (WHERE year = (SELECT y FROM full_y) AND duration_min > 30) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE year = (SELECT y FROM full_y)), 0) AS pct_gt_30_latest,
        100 * CAST(count(*) FILTER (WHERE year = (SELECT y FROM full_y) - 1 AND duration_min > 30) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE year = (SELECT y FROM full_y) - 1), 0) AS pct_gt_30_prev,
        median(duration_min) AS median_all,
        median(duration_min) FILTER (WHERE year = (SELECT y FROM full_y)) AS median_latest
    FROM a_buckets
)
SELECT pct_le_30, kpi_year, pct_gt_30_latest, pct_gt_30_prev,
       pct_gt_30_latest - pct_gt_30_prev AS pct_gt_30_change, median_all, median_latest
FROM k
