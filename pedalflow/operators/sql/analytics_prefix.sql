-- Reference form of the analytics tables the dashboard metrics read, continuing
-- the WITH list of star_prefix.sql: a_daily, a_hourly, a_top, a_gap, a_routes,
-- a_recent (last twelve route months), a_buckets (hourly buckets of 0-60 min),
-- a_totals (per-name traffic), a_flow (8 o'clock net flow) and a_util.
, a_daily AS (@daily_summaries@),
a_hourly AS (@hourly_counts@),
a_weekly AS (@weekly_summaries@),
a_monthly AS (@monthly_summaries@),
a_histogram AS (@trip_duration_histogram@),
a_band AS (@duration_band@),
a_return AS (@return_to_origin@),
a_top AS (@top_stations@),
a_gap AS (@station_demand_supply_gap@),
a_routes AS (@route_popularity@),
a_recent AS (
    SELECT * FROM a_routes
    WHERE year * 100 + month IN (
        SELECT DISTINCT year * 100 + month AS ym FROM a_routes ORDER BY ym DESC LIMIT 12)
),
a_buckets AS (
    SELECT *, avg_duration_minutes AS duration_min
    FROM a_hourly
    WHERE avg_duration_minutes > 0 AND avg_duration_minutes <= 60
),
a_totals AS (
    SELECT station_name,
           CAST(sum(trips_started) AS BIGINT) AS trips_started,
           CAST(sum(trips_ended) AS BIGINT) AS trips_ended,
           CAST(sum(trips_started) + sum(trips_ended) AS BIGINT) AS total_trips
    FROM a_top
    WHERE station_name IS NOT NULL
    GROUP BY station_name
),
a_flow AS (
    WITH r AS (SELECT * FROM a_recent WHERE trip_hour = 8),
    i AS (
        SELECT end_station_name AS station_name, year, month, day, sum(trip_count) AS inflow
        FROM r WHERE end_station_name IS NOT NULL GROUP BY ALL
    ),
    o AS (
        SELECT start_station_name AS station_name, year, month, day, sum(trip_count) AS outflow
        FROM r WHERE start_station_name IS NOT NULL GROUP BY ALL
    )
    SELECT coalesce(i.station_name, o.station_name) AS station_name,
           coalesce(i.year, o.year) AS year,
           coalesce(i.month, o.month) AS month,
           coalesce(i.day, o.day) AS day,
           CAST(8 AS BIGINT) AS trip_hour,
           CAST(coalesce(i.inflow, 0) AS BIGINT) AS inflow,
           CAST(coalesce(o.outflow, 0) AS BIGINT) AS outflow,
           CAST(coalesce(i.inflow, 0) - coalesce(o.outflow, 0) AS BIGINT) AS net_flow
    FROM i FULL OUTER JOIN o
      ON i.station_name = o.station_name AND i.year = o.year AND i.month = o.month AND i.day = o.day
),
a_util AS (
    WITH m AS (
        SELECT station_name, avg(inflow) AS ai, avg(outflow) AS ao, avg(net_flow) AS an
        FROM a_flow GROUP BY station_name
    )
    SELECT m.station_name, s.docks_count,
           m.ai AS avg_hourly_inflow, m.ao AS avg_hourly_outflow, m.an AS avg_hourly_net,
           m.an / s.docks_count AS utilization_net,
           m.ai / s.docks_count AS utilization_inflow,
           m.ao / s.docks_count AS utilization_outflow,
           (m.ai + m.ao) / s.docks_count AS utilization_total
    FROM m JOIN dim_stations s ON s.station_name = m.station_name
    WHERE s.docks_count > 0
),
a_areas AS (
    SELECT station_area, sum(trips_started + trips_ended) AS total
    FROM a_top WHERE station_area IS NOT NULL GROUP BY station_area
)
