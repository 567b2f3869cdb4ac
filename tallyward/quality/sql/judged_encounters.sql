-- Raw encounters with their patient's intake and a flag for each defect.
SELECT
    visit.*,
    patient.intake_date,
    patient.first_name || ' ' || patient.last_name AS patient_name,
    patient.patient_id IS NULL AS unknown_patient,
    visit.provider_id IS NULL AS unassigned,
    coalesce(visit.visit_date < patient.intake_date, false) AS early,
    row_number() OVER (
        PARTITION BY visit.patient_id, visit.provider_id, visit.visit_date
        ORDER BY visit.encounter_id
    ) > 1 AS repeated
FROM encounters AS visit LEFT JOIN patients AS patient ON patient.patient_id = visit.patient_id
