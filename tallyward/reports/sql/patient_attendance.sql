-- Every patient with staged visits, and how they kept them.
-- Uses: staged_visits
SELECT
    patient_id,
    first_name || ' ' || last_name AS patient_name,
    insurance_type,
    count(*) AS total_encounters,
    max(visit_date) AS last_visit,
    (DATE '2024-07-01' - max(visit_date))::INT AS days_since_last_visit,
    (100 * avg(missed::INT))::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate
FROM staged_visits JOIN patients USING (patient_id)
GROUP BY ALL
