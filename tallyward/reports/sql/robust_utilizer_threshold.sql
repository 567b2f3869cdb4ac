-- Each pass lowers a payer's ceiling on visits, until the baseline has nobody above the new one.
-- Uses: patient_attendance
WITH RECURSIVE passes (insurance_type, done, ceiling) AS (
    SELECT insurance_type, 0, max(total_encounters)::DECIMAL(30, 9)
    FROM patient_attendance
    GROUP BY insurance_type
    UNION ALL
    SELECT
        passes.insurance_type,
        done + 1,
        (avg(total_encounters) + 3 * stddev_pop(total_encounters))::DECIMAL(30, 9) AS lowered
    FROM passes JOIN patient_attendance AS patient
        ON patient.insurance_type IS NOT DISTINCT FROM passes.insurance_type
    WHERE total_encounters <= ceiling
    GROUP BY passes.insurance_type, done
    HAVING max(total_encounters) > lowered
),
judged AS (
    SELECT
        final.*,
        total_encounters,
        CASE WHEN total_encounters <= ceiling THEN total_encounters END AS in_baseline,
        avg(in_baseline) OVER payer + 1.5 * stddev_pop(in_baseline) OVER payer AS threshold
    FROM (
        SELECT insurance_type, max(done) AS done, min(ceiling) AS ceiling FROM passes GROUP BY ALL
    ) AS final
    JOIN patient_attendance AS patient
        ON patient.insurance_type IS NOT DISTINCT FROM final.insurance_type
    WINDOW payer AS (PARTITION BY final.insurance_type)
)
SELECT
    insurance_type,
    count(*) AS patient_count,
    max(done) AS rounds,
    count(in_baseline) AS baseline_patients,
    avg(in_baseline) AS baseline_avg,
    any_value(threshold) AS threshold,
    count(*) FILTER (total_encounters > threshold::DECIMAL(30, 9)) AS high_utilizers
FROM judged
GROUP BY insurance_type
