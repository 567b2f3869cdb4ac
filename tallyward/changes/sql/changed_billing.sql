-- The newest state of every row of billing, unless that is a delete.
SELECT * EXCLUDE (change_id, changed_at, exported_at, change_type)
FROM (SELECT * FROM billing UNION ALL BY NAME SELECT * FROM billing_changes)
QUALIFY change_type IS DISTINCT FROM 'delete' AND row_number() OVER (
    PARTITION BY billing_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
