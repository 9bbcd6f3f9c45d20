, latest AS (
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
