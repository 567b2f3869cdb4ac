-- New and returning patients per year.
-- Uses: staged_visits
SELECT
    year,
    count(DISTINCT patient_id) FILTER (is_new) AS new_patients,
    count(DISTINCT patient_id) FILTER (NOT is_new) AS returning_patients,
    (100 * returning_patients / (new_patients + returning_patients))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS retention_rate
FROM (SELECT *, year = min(year) OVER (PARTITION BY patient_id) AS is_new FROM staged_visits)
GROUP BY year
