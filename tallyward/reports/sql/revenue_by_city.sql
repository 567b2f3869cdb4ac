-- Revenue per standardised city.
-- Uses: billed_visits, stg_patients
SELECT
    city,
    count(DISTINCT patient_id) AS patient_count,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_revenue_per_encounter
FROM billed_visits JOIN stg_patients USING (patient_id)
GROUP BY ALL
