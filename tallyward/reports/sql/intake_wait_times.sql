-- Days from intake to the first visit.
-- Uses: staged_visits
SELECT
    referral_source,
    year(intake_date)::INT AS intake_year,
    count(*) AS patient_count,
    count(first_visit) AS seen_patients,
    quantile_disc(first_visit - intake_date, 0.5)::INT AS median_wait_days,
    quantile_disc(first_visit - intake_date, 0.9)::INT AS p90_wait_days
FROM patients
LEFT JOIN (
    SELECT patient_id, min(visit_date) AS first_visit FROM staged_visits GROUP BY ALL
) USING (patient_id)
WHERE intake_date IS NOT NULL
GROUP BY ALL
