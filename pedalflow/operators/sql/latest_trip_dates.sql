SELECT CAST(row_number() OVER (ORDER BY trip_start DESC) AS BIGINT) AS rank, trip_start,
       CAST(count(*) AS BIGINT) AS trip_count
FROM fact_trips
WHERE trip_start IS NOT NULL
GROUP BY trip_start
QUALIFY rank <= 10
