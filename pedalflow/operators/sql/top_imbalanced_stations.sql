SELECT CAST(row_number() OVER (ORDER BY abs(utilization_net) DESC, station_name, docks_count) AS BIGINT) AS rank,
       station_name, docks_count, utilization_net,
       station_name || ' (' || docks_count || ' docks)' AS station_label
FROM a_util
QUALIFY rank <= 10
