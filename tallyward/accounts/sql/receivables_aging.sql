-- Non-zero balances per payer and age at the end of the snapshot.
WITH balances AS (
    SELECT
        insurance_type,
        amount_billed - coalesce((
            SELECT sum(coalesce(amount_received, 0)) + sum(coalesce(amount_written_off, 0))
            FROM (SELECT DISTINCT * FROM payment_postings) AS posting
            WHERE posting.billing_id = billing.billing_id AND posted_date <= DATE '2024-06-30'
        ), 0) AS balance,
        DATE '2024-06-30' - (
            SELECT min(submitted_date) FROM bill_submissions AS sending
            WHERE sending.billing_id = billing.billing_id AND submitted_date <= DATE '2024-06-30'
        ) AS age
    FROM billing
)
SELECT
    insurance_type,
    CASE
        WHEN age > 120 THEN 'over 120'
        WHEN age > 90 THEN '91-120'
        WHEN age > 60 THEN '61-90'
        WHEN age > 30 THEN '31-60'
        WHEN age >= 0 THEN '0-30'
        ELSE 'unsent'
    END AS age_bucket,
    count(*) FILTER (balance > 0) AS open_bills,
    sum(greatest(balance, 0))::DECIMAL(20, 2) AS open_amount,
    count(*) FILTER (balance < 0) AS credit_bills,
    sum(least(balance, 0))::DECIMAL(20, 2) AS credit_amount
FROM balances
WHERE balance <> 0
GROUP BY ALL
