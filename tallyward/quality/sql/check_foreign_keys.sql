-- Exported visits and diagnoses whose patient was not exported.
-- Uses: declared_columns, export_records
SELECT
    table_name,
    column_name,
    count(field_values[place]) FILTER (known.id IS NULL) AS orphan_rows
FROM declared_columns
LEFT JOIN export_records USING (table_name)
LEFT JOIN (
    SELECT DISTINCT field_values[1] AS id FROM export_records WHERE table_name = 'patients'
) AS known ON known.id = field_values[place]
WHERE column_name = 'patient_id' AND table_name <> 'patients'
GROUP BY ALL
