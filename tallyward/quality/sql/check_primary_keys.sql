-- Null and repeated keys per keyed table of an export.
-- Uses: export_records
SELECT
    table_name,
    coalesce(sum(records) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
    count(id) FILTER (records > 1) AS duplicate_keys
FROM unnest(['patients', 'providers', 'encounters', 'billing']) AS keyed (table_name)
LEFT JOIN (
    SELECT table_name, field_values[1] AS id, count(*) AS records FROM export_records GROUP BY ALL
) USING (table_name)
GROUP BY table_name
