SELECT DISTINCT station_id FROM stg_stations WHERE station_id IS NOT NULL
