-- Visits without a provider.
-- Uses: judged_encounters
SELECT encounter_id, patient_id, visit_date, visit_type FROM judged_encounters WHERE unassigned
