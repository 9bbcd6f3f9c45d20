SELECT * FROM fact_trips
