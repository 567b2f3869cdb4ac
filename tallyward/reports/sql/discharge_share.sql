-- Patients with a discharge reason, by reason.
SELECT
    discharge_reason,
    count(*) AS patient_count,
    (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_of_discharged
FROM patients
WHERE discharge_reason IS NOT NULL
GROUP BY discharge_reason
