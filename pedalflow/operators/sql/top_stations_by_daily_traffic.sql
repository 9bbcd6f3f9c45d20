, span AS (SELECT date_diff('day', min(date), max(date)) + 1 AS days FROM a_daily)
SELECT CAST(row_number() OVER (ORDER BY CAST(t.total_trips AS DOUBLE) / s.days DESC, t.station_name) AS BIGINT) AS rank,
       t.station_name, t.trips_started, t.trips_ended, t.total_trips AS total_traffic,
       CAST(t.total_trips AS DOUBLE) / s.days AS avg_daily_traffic
FROM a_totals t CROSS JOIN span s
QUALIFY rank <= 10
