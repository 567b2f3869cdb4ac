-- Revenue per code, over every pair of a diagnosis row and a billed visit of its patient.
-- Uses: billed_visits
SELECT
    icd_code,
    count(DISTINCT patient_id) AS patient_count,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_revenue_per_encounter
FROM billed_visits JOIN diagnoses USING (patient_id)
GROUP BY ALL
