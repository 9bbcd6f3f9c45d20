, inflow AS (
    SELECT end_station_name AS name, sum(trip_count) AS i FROM a_recent
    WHERE end_station_name IS NOT NULL GROUP BY 1
),
outflow AS (
    SELECT start_station_name AS name, sum(trip_count) AS o FROM a_recent
    WHERE start_station_name IS NOT NULL GROUP BY 1
),
j AS (
    SELECT f.name AS station_name, CAST(f.i AS BIGINT) AS inflow, CAST(coalesce(g.o, 0) AS BIGINT) AS outflow,
           CAST(f.i + coalesce(g.o, 0) AS BIGINT) AS total_traffic, s.docks_count
    FROM inflow f
    LEFT JOIN outflow g ON g.name = f.name
    JOIN dim_stations s ON s.station_name = f.name
    WHERE s.docks_count > 0
)
SELECT CAST(row_number() OVER (ORDER BY total_traffic, station_name, docks_count) AS BIGINT) AS rank,
       station_name, inflow, outflow, total_traffic, docks_count
FROM j
QUALIFY rank <= 10
