, current AS (
    SELECT *,
           lower(regexp_replace(start_station_name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS start_key
    FROM cycle_hire_feed
    WHERE rental_id IS NOT NULL AND start_date IS NOT NULL
      AND exported_at <= make_timestamp(start_date) + INTERVAL 48 HOURS
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY exported_at DESC) = 1
)
SELECT CASE WHEN k.station_id IS NOT NULL THEN c.start_station_id ELSE n.station_id END AS start_station_id,
       date_trunc('hour', make_timestamp(c.start_date)) AS hour_start,
       CAST(count(DISTINCT c.rental_id) AS BIGINT) AS departures
FROM current c
LEFT JOIN stg_stations k ON k.station_id = c.start_station_id
LEFT JOIN name_lookup n ON n.name_key = c.start_key
GROUP BY 1, 2
