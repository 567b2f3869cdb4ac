-- The ten names and payers with the most billed visits.
-- Uses: billed_visits
SELECT
    first_name || ' ' || last_name AS patient_name,
    patients.insurance_type,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    (100 * avg(missed::INT))::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate
FROM billed_visits JOIN patients USING (patient_id)
GROUP BY ALL
ORDER BY count(*) DESC, patient_name NULLS FIRST, patients.insurance_type NULLS FIRST
LIMIT 10
