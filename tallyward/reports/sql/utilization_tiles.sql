-- Quartiles of each payer's patients.
-- Uses: patient_attendance
SELECT patient_id, insurance_type, total_encounters, (ntile(4) OVER most_first)::INT AS tile
FROM patient_attendance
WINDOW most_first AS (PARTITION BY insurance_type ORDER BY total_encounters DESC, patient_id)
