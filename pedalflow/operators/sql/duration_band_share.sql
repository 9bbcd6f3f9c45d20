, b AS (
    SELECT CASE WHEN duration_min <= 5 THEN 1 WHEN duration_min <= 15 THEN 2 WHEN duration_min <= 30 THEN 3
                WHEN duration_min <= 45 THEN 4 WHEN duration_min <= 60 THEN 5 ELSE 6 END AS band_order
    FROM a_buckets
),
bands AS (
    SELECT CAST(o AS BIGINT) AS band_order, l AS duration_band
    FROM (VALUES (1, 'Under 5 min'), (2, '5-15 min'), (3, '15-30 min'),
                 (4, '30-45 min'), (5, '45-60 min'), (6, 'Over 60 min')) v(o, l)
),
counted AS (
    SELECT bd.band_order, bd.duration_band, count(b.band_order) AS c, (SELECT count(*) FROM a_buckets) AS n
    FROM bands bd LEFT JOIN b ON b.band_order = bd.band_order
    GROUP BY bd.band_order, bd.duration_band
)
SELECT band_order, duration_band, CAST(c AS BIGINT) AS trip_count,
       CAST(CASE WHEN 2 * ((1000 * c) % nullif(n, 0)) > n THEN (1000 * c) // nullif(n, 0) + 1
                 WHEN 2 * ((1000 * c) % nullif(n, 0)) = n THEN (1000 * c) // nullif(n, 0) + ((1000 * c) // nullif(n, 0)) % 2
                 ELSE (1000 * c) // nullif(n, 0) END AS DOUBLE) / 10 AS pct
FROM counted
