-- The first import of every visit that has a provider and is not before intake.
SELECT visit.*
FROM encounters AS visit
WHERE visit.provider_id IS NOT NULL
  AND EXISTS (
      SELECT 1 FROM patients
      WHERE patients.patient_id = visit.patient_id AND patients.intake_date <= visit.visit_date
  )
QUALIFY row_number() OVER (
    PARTITION BY visit.patient_id, visit.provider_id, visit.visit_date ORDER BY visit.encounter_id
) = 1
