, gate AS (SELECT coalesce(bool_and(success), true) AS is_open FROM (@staging_quality_gate@))
, analytics_counts AS (
SELECT 'daily_summaries' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM a_daily
UNION ALL SELECT 'weekly_summaries', CAST(count(*) AS BIGINT) FROM a_weekly
UNION ALL SELECT 'monthly_summaries', CAST(count(*) AS BIGINT) FROM a_monthly
UNION ALL SELECT 'hourly_counts', CAST(count(*) AS BIGINT) FROM a_hourly
UNION ALL SELECT 'top_stations', CAST(count(*) AS BIGINT) FROM a_top
UNION ALL SELECT 'route_popularity', CAST(count(*) AS BIGINT) FROM a_routes
UNION ALL SELECT 'trip_duration_histogram', CAST(count(*) AS BIGINT) FROM a_histogram
UNION ALL SELECT 'duration_band', CAST(count(*) AS BIGINT) FROM a_band
UNION ALL SELECT 'return_to_origin', CAST(count(*) AS BIGINT) FROM a_return
UNION ALL SELECT 'station_demand_supply_gap', CAST(count(*) AS BIGINT) FROM a_gap
UNION ALL SELECT 'station_static', CAST(count(*) AS BIGINT) FROM dim_stations
)
-- One run on a fresh warehouse: the raw tables and the star are always
-- written; the analytics tables only when the staging gate is open, and with
-- no earlier contents their count is NULL otherwise.
SELECT 'cycle_hire_raw' AS table_name, true AS written, CAST(count(*) AS BIGINT) AS row_count FROM cycle_hire_raw
UNION ALL SELECT 'cycle_stations_raw', true, CAST(count(*) AS BIGINT) FROM cycle_stations_raw
UNION ALL SELECT 'dim_stations', true, CAST(count(*) AS BIGINT) FROM dim_stations
UNION ALL SELECT 'dim_dates', true, CAST(count(*) AS BIGINT) FROM dim_dates
UNION ALL SELECT 'fact_trips', true, CAST(count(*) AS BIGINT) FROM fact_trips
UNION ALL SELECT a.table_name, g.is_open, CASE WHEN g.is_open THEN a.row_count END FROM analytics_counts a CROSS JOIN gate g
