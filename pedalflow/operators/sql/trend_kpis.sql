, yearly AS (
    SELECT year, sum(trip_count) AS total, avg(avg_duration_minutes) AS dur
    FROM a_daily WHERE year IS NOT NULL GROUP BY year
),
months AS (
    SELECT year, count(DISTINCT month) AS n FROM a_daily WHERE year IS NOT NULL GROUP BY year
),
kpi AS (
    SELECT coalesce(max(CASE WHEN n = 12 THEN year END), min(year)) AS y FROM months
)
SELECT
    (SELECT avg(total) FROM yearly) AS avg_trips_per_year,
    k.y AS kpi_year,
    CAST(cur.total AS BIGINT) AS kpi_year_trips,
    CASE WHEN prev.total <> 0 THEN 100 * CAST(cur.total - prev.total AS DOUBLE) / prev.total END AS trips_pct_change,
    (SELECT avg(avg_duration_minutes) FROM a_daily) AS avg_duration_minutes,
    cur.dur AS kpi_year_duration,
    CASE WHEN prev.dur <> 0 THEN cur.dur - prev.dur END AS duration_change,
    (SELECT year FROM yearly ORDER BY total DESC, year LIMIT 1) AS peak_trips_year,
    (SELECT CAST(max(total) AS BIGINT) FROM yearly) AS peak_trips,
    (SELECT year FROM yearly ORDER BY dur DESC, year LIMIT 1) AS peak_duration_year,
    (SELECT max(dur) FROM yearly) AS peak_duration
FROM kpi k
LEFT JOIN yearly cur ON cur.year = k.y
LEFT JOIN yearly prev ON prev.year = k.y - 1
