-- The alerts after all bills have arrived.
-- Uses: overpaid_bills, orphaned_bills
SELECT billing_id, issue, encounter_id, amount_billed, amount_paid
FROM (
    SELECT 'overpaid_bill' AS issue, * FROM overpaid_bills
    UNION ALL BY NAME
    SELECT 'orphaned_bill' AS issue, * FROM orphaned_bills
    UNION ALL BY NAME
    SELECT 'missing_amount' AS issue, * FROM billing WHERE amount_billed - amount_paid IS NULL
)
