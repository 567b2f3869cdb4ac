-- Patients of each starting month by the months since.
-- Uses: staged_visits
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT patient_id, date_trunc('month', min(visit_date))::DATE AS cohort_month
        FROM staged_visits
        GROUP BY patient_id
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, visit_date)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients,
    cohort_size,
    (100 * active_patients / cohort_size)::DECIMAL(30, 9)::DECIMAL(4, 1) AS retention_rate
FROM staged_visits JOIN cohorts USING (patient_id)
GROUP BY cohort_month, months_since, cohort_size
