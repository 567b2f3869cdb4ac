-- Each year's patients set against those of the year before.
-- Uses: staged_visits
WITH present AS (
    SELECT DISTINCT patient_id, year, year = min(year) OVER (PARTITION BY patient_id) AS is_new
    FROM staged_visits
    WHERE visit_date <= DATE '2024-06-30'
),
expected AS (SELECT patient_id, year + 1 AS year, true AS came_last_year FROM present)
SELECT
    year,
    count(*) FILTER (is_new) AS new_patients,
    count(*) FILTER (NOT is_new AND came_last_year) AS retained_patients,
    count(*) FILTER (NOT is_new AND came_last_year IS NULL) AS reactivated_patients,
    count(*) FILTER (is_new IS NULL) AS lost_patients,
    (100 * retained_patients / nullif(count(came_last_year), 0))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_kept,
    year = 2024 AS is_partial_year
FROM present FULL JOIN expected USING (patient_id, year)
WHERE year <= 2024
GROUP BY year
