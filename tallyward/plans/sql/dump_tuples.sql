-- The tuples of the raw tables in the dump files, with their values and any problem.
-- Uses: declared_columns
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, string_split(sql_text, chr(10)) AS parts FROM dump_files)
),
tuples AS (
    SELECT
        *,
        last_value(nullif(regexp_extract(line, '^INSERT INTO (.+) VALUES$', 1), '') IGNORE NULLS)
            OVER (PARTITION BY file_id ORDER BY line_no) AS table_name,
        regexp_extract_all(line, $$NULL|-?[0-9]+(?:\.[0-9]+)?|'(?:[^']|'')*'$$) AS tokens
    FROM lines
    QUALIFY starts_with(line, '(')
),
cells AS (
    SELECT *, CASE
        WHEN starts_with(tokens[place], $$'$$) THEN replace(tokens[place][2:-2], $$''$$, $$'$$)
        ELSE nullif(tokens[place], 'NULL')
    END AS cell
    FROM tuples JOIN declared_columns USING (table_name)
),
checked AS (
    SELECT *, cell IS NULL OR CASE kind
        WHEN 'string' THEN length(cell) <= max_length
        WHEN 'bigint' THEN cell SIMILAR TO '-?[0-9]+' AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        WHEN 'int' THEN cell SIMILAR TO '-?[0-9]+' AND TRY_CAST(cell AS INT) IS NOT NULL
        WHEN 'decimal' THEN cell SIMILAR TO '-?[0-9]{1,8}([.][0-9]{1,2})?'
        WHEN 'date' THEN cell SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND cell >= '0001'
            AND TRY_CAST(cell AS DATE) IS NOT NULL
    END AS fits
    FROM cells
)
SELECT file_id, line_no, table_name, list(cell ORDER BY place) AS cells, CASE
    WHEN len(tokens) <> count(*)
        OR line[:-2] <> '(' || array_to_string(tokens, ',') || ')'
        OR line[-1] NOT IN (',', ';') THEN 'malformed'
    WHEN NOT bool_and(fits) THEN 'bad_value'
END AS problem
FROM checked
GROUP BY file_id, line_no, table_name, line, tokens
