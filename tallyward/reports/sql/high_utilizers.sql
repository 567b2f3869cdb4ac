-- Diagnosed patients far above the mean number of visits.
-- Uses: patient_attendance
SELECT
    patient_name,
    insurance_type,
    total_encounters,
    min(icd_code) AS primary_diagnosis,
    any_value(mean)::DECIMAL(30, 9)::DECIMAL(20, 1) AS clinic_avg,
    any_value(threshold)::DECIMAL(20, 1) AS high_utilizer_threshold
FROM (
    SELECT
        *,
        avg(total_encounters) OVER () AS mean,
        (mean + 1.5 * stddev_pop(total_encounters) OVER ())::DECIMAL(30, 9) AS threshold
    FROM patient_attendance
) JOIN diagnoses USING (patient_id)
WHERE total_encounters > threshold
GROUP BY ALL
