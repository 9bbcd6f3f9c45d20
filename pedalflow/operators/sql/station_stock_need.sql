, events AS (
    SELECT start_station_id AS station_id, trip_start_ts AS moment, -1 AS change FROM valid_trips
    UNION ALL
    SELECT end_station_id, trip_end_ts, 1 FROM valid_trips
),
balances AS (
    SELECT station_id, CAST(moment AS DATE) AS date, change,
           SUM(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
    FROM events WHERE station_id IS NOT NULL AND moment IS NOT NULL
),
days AS (
    SELECT station_id, date, CAST(GREATEST(0, -MIN(balance)) AS BIGINT) AS bikes_needed,
           CAST(GREATEST(0, MAX(balance)) AS BIGINT) AS docks_needed, CAST(SUM(change) AS BIGINT) AS net_flow
    FROM balances GROUP BY ALL
)
SELECT days.*, bikes_needed + docks_needed > docks_count AS needs_visit
FROM days LEFT JOIN dim_stations USING (station_id)
