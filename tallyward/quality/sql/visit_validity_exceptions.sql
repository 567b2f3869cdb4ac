-- Visits outside the provider's employment or the patient's care.
SELECT encounter_id, 'before_hire' AS issue, patient_id, provider_id, visit_date,
    (hire_date - visit_date)::INT AS days_off
FROM encounters JOIN providers USING (provider_id)
WHERE visit_date < hire_date
UNION ALL
SELECT encounter_id, 'after_discharge', patient_id, provider_id, visit_date,
    (visit_date - discharge_date)::INT
FROM encounters JOIN patients USING (patient_id)
WHERE visit_date > discharge_date
UNION ALL
SELECT encounter_id, 'unknown_provider', patient_id, provider_id, visit_date, NULL
FROM encounters ANTI JOIN providers USING (provider_id)
WHERE provider_id IS NOT NULL
