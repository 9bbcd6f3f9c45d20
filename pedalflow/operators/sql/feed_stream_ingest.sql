SELECT rental_id, exported_at, start_date, end_date, duration, bike_id, start_station_id, start_station_name,
       end_station_id, end_station_name
FROM cycle_hire_feed
WHERE rental_id IS NOT NULL AND start_date IS NOT NULL AND (duration IS NULL OR duration >= 0)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY exported_at DESC) = 1
