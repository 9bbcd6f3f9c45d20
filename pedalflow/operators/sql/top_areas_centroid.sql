, top5 AS (
    SELECT station_area, chr(CAST(64 + rn AS INTEGER)) AS area_letter
    FROM (SELECT *, row_number() OVER (ORDER BY total DESC, station_area) AS rn FROM a_areas)
    WHERE rn <= 5
),
ranked AS (
    SELECT t.*, p.area_letter, t.trips_started + t.trips_ended AS total_trips,
           row_number() OVER (PARTITION BY t.station_area
                              ORDER BY t.trips_started + t.trips_ended DESC, t.station_id, t.year, t.month) AS rk
    FROM a_top t JOIN top5 p ON p.station_area = t.station_area
)
, per_area AS (
SELECT station_area, area_letter, CAST(rk AS BIGINT) AS rank, station_id, station_name, year, month,
       latitude, longitude, CAST(total_trips AS BIGINT) AS total_trips,
       CAST(total_trips AS DOUBLE) / max(total_trips) OVER (PARTITION BY station_area) * 40 + 5 AS weight
FROM ranked
WHERE rk <= 5
)
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM per_area
