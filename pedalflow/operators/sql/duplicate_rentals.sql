SELECT rental_id, CAST(count(*) AS BIGINT) AS occurrences,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM cycle_hire_raw r WHERE r.rental_id = t.rental_id)) AS BIGINT) AS distinct_versions
FROM cycle_hire_raw t
WHERE rental_id IS NOT NULL
GROUP BY rental_id
HAVING count(*) > 1
