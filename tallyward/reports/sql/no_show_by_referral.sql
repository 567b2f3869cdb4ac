-- Missed visits per referral source.
-- Uses: staged_visits
SELECT
    referral_source,
    (100 * avg(missed::INT))::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate,
    count(DISTINCT patient_id) AS total_patients
FROM staged_visits JOIN patients USING (patient_id)
GROUP BY ALL
