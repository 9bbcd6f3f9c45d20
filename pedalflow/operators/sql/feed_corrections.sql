, latest AS (
    SELECT * FROM cycle_hire_feed
    WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY exported_at DESC) = 1
),
pairs AS (
    SELECT r.rental_id, count(*) OVER (PARTITION BY r.rental_id) AS raw_versions,
           r.start_date IS DISTINCT FROM f.start_date AS d_start_date,
           r.end_date IS DISTINCT FROM f.end_date AS d_end_date,
           r.duration IS DISTINCT FROM f.duration AS d_duration,
           r.bike_id IS DISTINCT FROM f.bike_id AS d_bike_id,
           r.start_station_id IS DISTINCT FROM f.start_station_id AS d_start_station_id,
           r.start_station_name IS DISTINCT FROM f.start_station_name AS d_start_station_name,
           r.end_station_id IS DISTINCT FROM f.end_station_id AS d_end_station_id,
           r.end_station_name IS DISTINCT FROM f.end_station_name AS d_end_station_name
    FROM cycle_hire_raw r JOIN latest f ON f.rental_id = r.rental_id
),
fields AS (
    SELECT rental_id, raw_versions, 'start_date' AS field FROM pairs WHERE d_start_date
    UNION ALL SELECT rental_id, raw_versions, 'end_date' FROM pairs WHERE d_end_date
    UNION ALL SELECT rental_id, raw_versions, 'duration' FROM pairs WHERE d_duration
    UNION ALL SELECT rental_id, raw_versions, 'bike_id' FROM pairs WHERE d_bike_id
    UNION ALL SELECT rental_id, raw_versions, 'start_station_id' FROM pairs WHERE d_start_station_id
    UNION ALL SELECT rental_id, raw_versions, 'start_station_name' FROM pairs WHERE d_start_station_name
    UNION ALL SELECT rental_id, raw_versions, 'end_station_id' FROM pairs WHERE d_end_station_id
    UNION ALL SELECT rental_id, raw_versions, 'end_station_name' FROM pairs WHERE d_end_station_name
)
SELECT DISTINCT rental_id, field, CAST(raw_versions AS BIGINT) AS raw_versions FROM fields
