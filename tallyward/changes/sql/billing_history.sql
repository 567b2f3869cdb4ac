-- The events of each bill in order; all but the deletes are versions.
SELECT
    billing_id, encounter_id, insurance_type, amount_billed, amount_paid, payment_status,
    (row_number() OVER (PARTITION BY billing_id ORDER BY place))::INT AS version_no,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER events AS place, lead(changed_at) OVER events AS valid_to
    FROM (SELECT * FROM billing UNION ALL BY NAME SELECT DISTINCT * FROM billing_changes)
    WINDOW events AS (PARTITION BY billing_id ORDER BY changed_at NULLS FIRST, change_id)
)
WHERE change_type IS DISTINCT FROM 'delete'
