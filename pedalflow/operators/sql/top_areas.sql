SELECT chr(CAST(64 + rn AS INTEGER)) AS area_letter, station_area, CAST(total AS BIGINT) AS total_trips
FROM (SELECT *, row_number() OVER (ORDER BY total DESC, station_area) AS rn FROM a_areas)
WHERE rn <= 5
