-- What loading does with each tuple.
-- Uses: dump_tuples
WITH keyed AS (
    SELECT
        *,
        CASE WHEN table_name <> 'diagnoses' THEN TRY_CAST(cells[1] AS BIGINT) END AS id,
        TRY_CAST(
            CASE table_name WHEN 'encounters' THEN cells[2] WHEN 'diagnoses' THEN cells[1] END
            AS BIGINT
        ) AS patient
    FROM dump_tuples
),
screened AS (
    SELECT *, CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN id IS NULL AND table_name <> 'diagnoses' THEN 'null_key'
        WHEN patient IS NOT NULL AND patient NOT IN (
            SELECT id FROM keyed
            WHERE table_name = 'patients' AND problem IS NULL AND id IS NOT NULL
        ) THEN 'unknown_patient'
    END AS refusal
    FROM keyed
)
SELECT file_id, line_no, table_name, cells, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN id IS NOT NULL AND row_number() OVER same_key > 1 THEN 'duplicate_key'
    ELSE 'loaded'
END AS outcome
FROM screened
WINDOW same_key AS (PARTITION BY table_name, id, refusal ORDER BY file_id, line_no)
