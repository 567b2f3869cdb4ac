-- Each patient's tier after all visits have arrived.
-- Uses: patient_tiers
SELECT patient_id, total_encounters, no_show_rate, last_visit, risk_classification
FROM patient_tiers
