SELECT CAST(row_number() OVER (ORDER BY utilization_total DESC, station_name, docks_count) AS BIGINT) AS rank,
       station_name, docks_count, utilization_total,
       station_name || ' (' || docks_count || ' docks)' AS station_label
FROM a_util
QUALIFY rank <= 10
