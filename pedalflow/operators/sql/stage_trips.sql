SELECT * FROM stg_trips
