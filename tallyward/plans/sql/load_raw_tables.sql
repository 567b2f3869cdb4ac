-- The profile of the original tables, which a trip through CSV must not change.
SELECT
    table_name,
    column_name,
    figures[1]::BIGINT AS row_count,
    figures[1]::BIGINT - figures[2]::BIGINT AS null_count,
    figures[3]::BIGINT AS distinct_count,
    figures[4] AS min_value,
    figures[5] AS max_value
FROM (
    SELECT 'patients' AS table_name, * FROM (UNPIVOT (
        SELECT [
            count(*)::TEXT, count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT
        ] AS '\0' FROM patients
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'providers' AS table_name, * FROM (UNPIVOT (
        SELECT [
            count(*)::TEXT, count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT
        ] AS '\0' FROM providers
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'encounters' AS table_name, * FROM (UNPIVOT (
        SELECT [
            count(*)::TEXT, count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT
        ] AS '\0' FROM encounters
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'diagnoses' AS table_name, * FROM (UNPIVOT (
        SELECT [
            count(*)::TEXT, count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT
        ] AS '\0' FROM diagnoses
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'billing' AS table_name, * FROM (UNPIVOT (
        SELECT [
            count(*)::TEXT, count(COLUMNS(*))::TEXT, count(DISTINCT COLUMNS(*))::TEXT,
            min(COLUMNS(*))::TEXT, max(COLUMNS(*))::TEXT
        ] AS '\0' FROM billing
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
)
