, flows AS (
    SELECT start_station_id AS station_id, make_date(year, month, day) AS date, trip_hour, -trip_count AS flow FROM a_recent
    UNION ALL
    SELECT end_station_id, make_date(year, month, day), trip_hour, trip_count FROM a_recent
),
means AS (
    SELECT station_id, CAST(dayofweek(date) + 1 AS BIGINT) AS weekday, trip_hour,
           count(DISTINCT date) AS active_days, CAST(sum(flow) AS BIGINT) AS net
    FROM flows WHERE station_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.station_id, s.station_name, s.docks_count, weekday, trip_hour, active_days,
       net / active_days AS avg_net_flow, net / active_days / s.docks_count AS net_flow_per_dock,
       CASE sign(net) WHEN 1 THEN 'fills' WHEN -1 THEN 'empties' ELSE 'balanced' END AS tendency
FROM means m JOIN dim_stations s ON m.station_id = s.station_id AND s.docks_count > 0
