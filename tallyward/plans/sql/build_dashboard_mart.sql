-- Each staged visit with its patient, its provider and the totals of its staged bills.
-- Uses: stg_encounters, stg_patients, stg_billing
SELECT
    encounter_id,
    visit_date,
    quarter(visit_date)::INTEGER AS quarter,
    patient_id,
    city,
    stg_patients.insurance_type,
    provider_id,
    role,
    providers.provider_id IS NOT NULL AS provider_listed,
    show_status IS NOT DISTINCT FROM 'No Show' AS no_show,
    count(billing_id) AS bill_count,
    coalesce(sum(amount_billed), 0)::DECIMAL(20, 2) AS total_billed,
    coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS total_revenue
FROM stg_encounters
JOIN stg_patients USING (patient_id)
LEFT JOIN providers USING (provider_id)
LEFT JOIN stg_billing USING (encounter_id)
GROUP BY ALL
