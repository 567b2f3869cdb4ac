-- Every billed visit split evenly between its patient's families of codes.
-- Uses: billed_visits
WITH families AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY patient_id) AS part
    FROM (SELECT DISTINCT patient_id, trim(icd_code, ' ')[:2] AS diagnosis_family FROM diagnoses)
    WHERE diagnosis_family SIMILAR TO '[A-Z][0-9]'
)
SELECT
    diagnosis_family,
    count(DISTINCT patient_id) AS patient_count,
    sum(coalesce(part, 1)) AS allocated_encounters,
    sum(coalesce(part, 1) * amount_paid) AS allocated_revenue,
    allocated_revenue / allocated_encounters AS avg_revenue_per_encounter
FROM billed_visits LEFT JOIN families USING (patient_id)
GROUP BY diagnosis_family
