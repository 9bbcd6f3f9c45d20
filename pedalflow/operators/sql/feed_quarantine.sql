SELECT CASE WHEN rental_id IS NULL THEN 'null_rental_id' WHEN start_date IS NULL THEN 'null_start'
            ELSE 'negative_duration' END AS reason,
       exported_at, rental_id, start_date, end_date, duration, bike_id, start_station_id, start_station_name,
       end_station_id, end_station_name
FROM cycle_hire_feed
WHERE rental_id IS NULL OR start_date IS NULL OR duration < 0
