-- Visits dated before their patient's intake.
-- Uses: judged_encounters
SELECT patient_name, encounter_id, visit_date, intake_date FROM judged_encounters WHERE early
