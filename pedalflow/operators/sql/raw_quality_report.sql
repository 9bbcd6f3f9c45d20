, suite_rows AS (
    SELECT c.check_id, c.suite, c.expectation_type, c.column_name, c.min_value, c.max_value, c.mostly, c.value_set,
           CASE c.column_name WHEN 'rental_id' THEN t.rental_id WHEN 'duration' THEN t.duration
                WHEN 'start_station_id' THEN t.start_station_id WHEN 'end_station_id' THEN t.end_station_id
                WHEN 'bike_id' THEN t.bike_id END AS v
    FROM quality_checks c CROSS JOIN cycle_hire_raw t
    WHERE c.suite = 'cycle_hire_raw_suite'
    UNION ALL
    SELECT c.check_id, c.suite, c.expectation_type, c.column_name, c.min_value, c.max_value, c.mostly, c.value_set,
           CASE c.column_name WHEN 'rental_id' THEN t.rental_id WHEN 'duration' THEN t.duration
                WHEN 'start_station_id' THEN t.start_station_id WHEN 'end_station_id' THEN t.end_station_id
                WHEN 'bike_id' THEN t.bike_id END AS v
    FROM quality_checks c CROSS JOIN stg_trips t
    WHERE c.suite = 'stg_cycle_hire_suite'
),
counted AS (
    SELECT check_id, suite, expectation_type, column_name AS "column", any_value(mostly) AS mostly,
           count(*) AS n, count(*) - count(v) AS missing,
           count(CASE
                 WHEN expectation_type = 'expect_column_values_to_not_be_null' THEN CASE WHEN v IS NULL THEN 1 END
                 WHEN expectation_type = 'expect_column_values_to_be_between'
                     THEN CASE WHEN v IS NOT NULL AND (v < min_value OR v > max_value) THEN 1 END
                 WHEN expectation_type = 'expect_column_values_to_be_in_set'
                     THEN CASE WHEN v IS NOT NULL AND NOT list_contains(value_set, v) THEN 1 END
                 END) AS bad,
           expectation_type = 'expect_column_values_to_not_be_null' AS all_rows
    FROM suite_rows
    GROUP BY check_id, suite, expectation_type, column_name
),
validated AS (
    SELECT check_id, suite, expectation_type, "column", CAST(n AS BIGINT) AS element_count,
           CAST(missing AS BIGINT) AS missing_count,
           100 * CAST(missing AS DOUBLE) / nullif(n, 0) AS missing_percent,
           CAST(bad AS BIGINT) AS unexpected_count,
           100 * CAST(bad AS DOUBLE) / nullif(CASE WHEN all_rows THEN n ELSE n - missing END, 0) AS unexpected_percent,
           (CASE WHEN all_rows THEN n ELSE n - missing END) = 0
               OR CAST((CASE WHEN all_rows THEN n ELSE n - missing END) - bad AS DOUBLE)
                  / (CASE WHEN all_rows THEN n ELSE n - missing END) >= coalesce(mostly, 1.0) AS success
    FROM counted
)
SELECT check_id, expectation_type, "column", element_count, missing_count, unexpected_count, unexpected_percent, success FROM validated WHERE suite = 'cycle_hire_raw_suite'
