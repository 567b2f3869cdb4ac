-- The readable patient tuples, typed.
-- Uses: dump_tuples
SELECT
    file_id,
    line_no::INT AS line_no,
    cells[1]::BIGINT AS patient_id,
    cells[2] AS first_name,
    cells[3] AS last_name,
    cells[4]::DATE AS date_of_birth,
    cells[5] AS gender,
    cells[6] AS city,
    cells[7] AS insurance_type,
    cells[8] AS referral_source,
    cells[9]::DATE AS intake_date,
    cells[10]::DATE AS discharge_date,
    cells[11] AS discharge_reason
FROM dump_tuples
WHERE table_name = 'patients' AND problem IS NULL
