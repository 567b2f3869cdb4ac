-- The outreach list.
-- Uses: patient_tiers
SELECT * EXCLUDE (patient_id, last_visit) FROM patient_tiers
