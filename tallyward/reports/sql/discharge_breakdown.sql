-- All patients by discharge reason.
SELECT
    ifnull(discharge_reason, 'Still Active') AS discharge_status,
    count(*) AS patient_count,
    (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_of_total
FROM patients
GROUP BY discharge_reason
