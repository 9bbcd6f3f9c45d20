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
