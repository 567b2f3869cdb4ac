-- Exported records that have one value per column of a raw table.
-- Uses: declared_columns
SELECT * FROM export_rows
WHERE (table_name, len(field_values)) IN (
    SELECT (table_name, count(*)) FROM declared_columns GROUP BY table_name
)
