-- Exported values that do not fit their column.
-- Uses: declared_columns, export_records
WITH cells AS (
    SELECT *, field_values[place] AS cell
    FROM declared_columns LEFT JOIN export_records USING (table_name)
)
SELECT table_name, column_name, count(cell) FILTER (NOT CASE kind
    WHEN 'string' THEN length(cell) <= max_length
    WHEN 'bigint' THEN cell SIMILAR TO '-?[0-9]+' AND TRY_CAST(cell AS BIGINT) IS NOT NULL
    WHEN 'int' THEN cell SIMILAR TO '-?[0-9]+' AND TRY_CAST(cell AS INT) IS NOT NULL
    WHEN 'decimal' THEN cell SIMILAR TO '-?[0-9]{1,8}([.][0-9]{1,2})?'
    WHEN 'date' THEN cell SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND cell >= '0001'
        AND TRY_CAST(cell AS DATE) IS NOT NULL
END) AS bad_rows
FROM cells
GROUP BY ALL
