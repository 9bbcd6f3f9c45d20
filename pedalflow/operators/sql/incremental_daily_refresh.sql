-- standalone
-- Daily summaries over the raw trips with the feed merged in: the star
-- expressions run over merged_raw instead of cycle_hire_raw.
-- Reference form of staging and the star schema, for DuckDB over the raw tables
-- cycle_hire_raw and cycle_stations_raw.  Each report's reference SQL starts with
-- these common table expressions.  The character class [\s\x{0b}\x{85}\x{a0}
-- \x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] is Unicode
-- white space.
WITH merged_raw AS (
    WITH latest AS (
        SELECT rental_id, start_date, end_date, duration, bike_id, start_station_id, start_station_name,
               end_station_id, end_station_name
        FROM cycle_hire_feed
        WHERE rental_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY exported_at DESC) = 1
    )
    SELECT r.* FROM cycle_hire_raw r
    WHERE r.rental_id IS NULL OR r.rental_id NOT IN (SELECT rental_id FROM latest)
    UNION ALL
    SELECT * FROM latest
),
stg_stations AS (
    SELECT
        id AS station_id,
        regexp_replace(name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS station_name,
        latitude, longitude, installed, locked, install_date, removal_date, temporary, docks_count
    FROM cycle_stations_raw
),
name_lookup AS (
    SELECT lower(station_name) AS name_key, min(station_id) AS station_id
    FROM stg_stations
    WHERE station_name IS NOT NULL
    GROUP BY 1
),
raw_keyed AS (
    SELECT
        t.*,
        lower(regexp_replace(t.start_station_name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS start_key,
        lower(regexp_replace(t.end_station_name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS end_key
    FROM merged_raw t
),
stg_trips AS (
    SELECT
        t.rental_id,
        make_timestamp(t.start_date) AS start_date,
        make_timestamp(t.end_date) AS end_date,
        t.duration,
        t.bike_id,
        CASE WHEN ks.station_id IS NOT NULL THEN t.start_station_id ELSE ns.station_id END AS start_station_id,
        t.start_station_name,
        CASE WHEN ke.station_id IS NOT NULL THEN t.end_station_id ELSE ne.station_id END AS end_station_id,
        t.end_station_name,
        (ks.station_id IS NULL AND ns.station_id IS NOT NULL) AS start_station_id_replaced,
        (ke.station_id IS NULL AND ne.station_id IS NOT NULL) AS end_station_id_replaced
    FROM raw_keyed t
    LEFT JOIN stg_stations ks ON ks.station_id = t.start_station_id
    LEFT JOIN name_lookup ns ON ns.name_key = t.start_key
    LEFT JOIN stg_stations ke ON ke.station_id = t.end_station_id
    LEFT JOIN name_lookup ne ON ne.name_key = t.end_key
),
dim_stations AS (
    SELECT station_id, station_name, latitude, longitude, installed, locked,
           install_date, removal_date, temporary, docks_count
    FROM stg_stations
),
dim_dates AS (
    SELECT DISTINCT
        d AS date,
        CAST(year(d) AS BIGINT) AS year,
        CAST(month(d) AS BIGINT) AS month,
        CAST(day(d) AS BIGINT) AS day,
        CAST(dayofweek(d) + 1 AS BIGINT) AS weekday
    FROM (
        SELECT CAST(start_date AS DATE) AS d FROM stg_trips
        UNION ALL
        SELECT CAST(end_date AS DATE) AS d FROM stg_trips
    )
),
fact_trips AS (
    SELECT
        t.rental_id,
        CAST(t.start_date AS DATE) AS trip_start,
        CAST(t.end_date AS DATE) AS trip_end,
        t.start_date AS trip_start_ts,
        t.end_date AS trip_end_ts,
        t.duration,
        t.bike_id,
        t.start_station_id,
        s.station_name AS start_station_name,
        CASE WHEN s.station_name LIKE '%,%'
             THEN regexp_extract(s.station_name, '(?s)^[^,]*,[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(.*)$', 1) END AS start_station_area,
        t.end_station_id,
        e.station_name AS end_station_name,
        CASE WHEN e.station_name LIKE '%,%'
             THEN regexp_extract(e.station_name, '(?s)^[^,]*,[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(.*)$', 1) END AS end_station_area
    FROM stg_trips t
    LEFT JOIN dim_stations s ON s.station_id = t.start_station_id
    LEFT JOIN dim_stations e ON e.station_id = t.end_station_id
),
valid_trips AS (
    SELECT * FROM fact_trips WHERE duration BETWEEN 60 AND 14400
)
, agg AS (
    SELECT d.date, d.year, d.month, d.weekday,
           count(v.rental_id) AS trip_count,
           sum(v.duration) AS s, count(v.duration) AS n,
           min(v.duration) AS mn, max(v.duration) AS mx
    FROM valid_trips v
    LEFT JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY d.date, d.year, d.month, d.weekday
)
SELECT date, year, month, weekday,
       CAST(trip_count AS BIGINT) AS trip_count,
       CAST(sign(s) * ((200 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) / 100 AS avg_duration_minutes,
       CAST(sign(mn) * ((200 * abs(mn) + 60) // 120) AS DOUBLE) / 100 AS min_duration_minutes,
       CAST(sign(mx) * ((200 * abs(mx) + 60) // 120) AS DOUBLE) / 100 AS max_duration_minutes
FROM agg
