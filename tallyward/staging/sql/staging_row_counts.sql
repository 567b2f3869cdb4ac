-- The rows of each staged table.
-- Uses: stg_patients, stg_encounters, stg_billing
SELECT * FROM (
    VALUES
        ('stg_patients', (SELECT count(*) FROM stg_patients)),
        ('stg_encounters', (SELECT count(*) FROM stg_encounters)),
        ('stg_billing', (SELECT count(*) FROM stg_billing))
) AS counts (table_name, row_count)
