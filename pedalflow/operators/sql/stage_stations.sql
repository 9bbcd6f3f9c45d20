SELECT * FROM stg_stations
