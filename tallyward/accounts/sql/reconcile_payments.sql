-- Bills that disagree with their postings, and postings of unknown bills.
WITH postings AS (SELECT DISTINCT * FROM payment_postings)
SELECT
    billing_id,
    CASE WHEN count(posting_id) = 0 THEN 'not_posted' ELSE 'amount_differs' END AS issue,
    insurance_type,
    amount_paid,
    count(posting_id) AS posting_count,
    coalesce(sum(amount_received), 0)::DECIMAL(20, 2) AS total_received,
    (total_received - coalesce(amount_paid, 0))::DECIMAL(20, 2) AS difference
FROM billing LEFT JOIN postings USING (billing_id)
GROUP BY billing_id, insurance_type, amount_paid
HAVING difference <> 0
UNION ALL
SELECT
    billing_id,
    'unknown_bill',
    NULL,
    NULL,
    count(*),
    coalesce(sum(amount_received), 0)::DECIMAL(20, 2) AS total_received,
    total_received
FROM postings ANTI JOIN billing USING (billing_id)
GROUP BY billing_id
