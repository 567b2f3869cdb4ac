-- Patients above the mean of their payer.
-- Uses: patient_attendance
SELECT patient_id, insurance_type, total_encounters
FROM patient_attendance AS patient
WHERE total_encounters > (
    SELECT avg(peer.total_encounters)
    FROM patient_attendance AS peer
    WHERE peer.insurance_type = patient.insurance_type
)
