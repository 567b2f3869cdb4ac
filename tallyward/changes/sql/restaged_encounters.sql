-- The staged visits, rebuilt in full after the changes.
-- Uses: merge_encounter_changes
SELECT visit.*
FROM merge_encounter_changes AS visit JOIN patients USING (patient_id)
WHERE provider_id IS NOT NULL AND intake_date <= visit_date
QUALIFY encounter_id = min(encounter_id) OVER (PARTITION BY patient_id, provider_id, visit_date)
