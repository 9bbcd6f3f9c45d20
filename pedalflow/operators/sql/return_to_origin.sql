, agg AS (
    SELECT d.year, d.month,
           count(CASE WHEN v.start_station_id = v.end_station_id THEN 1 END) AS same_station_trips,
           count(*) AS total_trips
    FROM valid_trips v
    JOIN dim_dates d ON d.date = v.trip_start
    GROUP BY 1, 2
)
SELECT year, month, CAST(same_station_trips AS BIGINT) AS same_station_trips,
       CAST(total_trips AS BIGINT) AS total_trips,
       CAST((20000 * same_station_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 100 AS pct_same_station_trips
FROM agg
