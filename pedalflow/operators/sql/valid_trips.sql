SELECT * FROM valid_trips
