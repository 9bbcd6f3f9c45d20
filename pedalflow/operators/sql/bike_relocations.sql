, trips AS (
    SELECT * FROM fact_trips WHERE bike_id IS NOT NULL AND trip_start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bike_id, trip_start_ts
        ORDER BY trip_end_ts DESC NULLS LAST, end_station_id DESC NULLS LAST, start_station_id DESC NULLS LAST) = 1
),
moves AS (
    SELECT trip_start_ts, start_station_id AS target,
           lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY trip_start_ts) AS source
    FROM trips
),
sides AS (
    SELECT source AS station_id, trip_start_ts, 1 AS removed, 0 AS added FROM moves WHERE source <> target
    UNION ALL
    SELECT target, trip_start_ts, 0, 1 FROM moves WHERE source <> target
)
SELECT station_id, CAST(year(trip_start_ts) AS BIGINT) AS year, CAST(month(trip_start_ts) AS BIGINT) AS month,
       CAST(sum(removed) AS BIGINT) AS bikes_removed, CAST(sum(added) AS BIGINT) AS bikes_added
FROM sides GROUP BY 1, 2, 3
