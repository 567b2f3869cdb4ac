-- Each city's mean payment next to the mean of its visits' payer means.
-- Uses: billed_visits, stg_patients
SELECT
    city,
    count(*) AS total_encounters,
    avg(amount_paid) AS avg_revenue_per_encounter,
    avg(usual_payment) AS expected_revenue_per_encounter,
    avg(amount_paid - usual_payment) AS local_effect
FROM (
    SELECT *, avg(amount_paid) OVER (PARTITION BY insurance_type) AS usual_payment
    FROM billed_visits
) JOIN stg_patients USING (patient_id)
GROUP BY ALL
