, flags AS (
    SELECT CAST(year(make_timestamp(t.start_date)) AS BIGINT) AS year,
           CAST(month(make_timestamp(t.start_date)) AS BIGINT) AS month,
           t.start_station_id IS NULL AS s_null,
           t.start_station_id IS NOT NULL AND t.start_station_id NOT IN (SELECT station_id FROM stg_stations) AS s_unknown,
           t.end_station_id IS NULL AS e_null,
           t.end_station_id IS NOT NULL AND t.end_station_id NOT IN (SELECT station_id FROM stg_stations) AS e_unknown
    FROM cycle_hire_raw t
),
staged AS (
    SELECT CAST(year(start_date) AS BIGINT) AS year, CAST(month(start_date) AS BIGINT) AS month,
           start_station_id_replaced AS s_rep, start_station_id IS NULL AS s_unres,
           end_station_id_replaced AS e_rep, end_station_id IS NULL AS e_unres
    FROM stg_trips
),
raw_counts AS (
    SELECT year, month, 'start' AS role, count(*) AS trips, count(CASE WHEN s_null THEN 1 END) AS raw_null,
           count(CASE WHEN s_unknown THEN 1 END) AS raw_unknown FROM flags GROUP BY ALL
    UNION ALL
    SELECT year, month, 'end', count(*), count(CASE WHEN e_null THEN 1 END), count(CASE WHEN e_unknown THEN 1 END)
    FROM flags GROUP BY ALL
),
staged_counts AS (
    SELECT year, month, 'start' AS role, count(CASE WHEN s_rep THEN 1 END) AS repaired,
           count(CASE WHEN s_unres THEN 1 END) AS unresolved FROM staged GROUP BY ALL
    UNION ALL
    SELECT year, month, 'end', count(CASE WHEN e_rep THEN 1 END), count(CASE WHEN e_unres THEN 1 END)
    FROM staged GROUP BY ALL
)
SELECT r.year, r.month, r.role, CAST(r.trips AS BIGINT) AS trips, CAST(r.raw_null AS BIGINT) AS raw_null,
       CAST(r.raw_unknown AS BIGINT) AS raw_unknown, CAST(s.repaired AS BIGINT) AS repaired,
       CAST(s.unresolved AS BIGINT) AS unresolved
FROM raw_counts r
JOIN staged_counts s ON s.year IS NOT DISTINCT FROM r.year AND s.month IS NOT DISTINCT FROM r.month AND s.role = r.role
