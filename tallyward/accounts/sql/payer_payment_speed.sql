-- Per payer and quarter, the bills paid by each deadline among those for which it has passed.
WITH sent AS (
    SELECT billing_id, min(submitted_date) AS first_sent, count(*) AS sendings
    FROM bill_submissions WHERE submitted_date <= DATE '2024-06-30' GROUP BY ALL
),
paid AS (
    SELECT billing_id, min(posted_date) AS first_paid
    FROM payment_postings WHERE amount_received > 0 GROUP BY ALL
),
timed AS (
    SELECT *, DATE '2024-06-30' - first_sent AS waited, first_paid - first_sent AS took
    FROM billing JOIN sent USING (billing_id) LEFT JOIN paid USING (billing_id)
    WHERE payment_status IS DISTINCT FROM 'Missed Visit'
)
SELECT
    insurance_type,
    date_trunc('quarter', first_sent)::DATE AS quarter_start,
    count(*) AS sent_bills,
    count(*) FILTER (sendings > 1) AS resent_bills,
    (100 * avg(coalesce(took <= 30, false)::INT) FILTER (waited >= 30))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_paid_in_30,
    (100 * avg(coalesce(took <= 60, false)::INT) FILTER (waited >= 60))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_paid_in_60,
    (100 * avg(coalesce(took <= 90, false)::INT) FILTER (waited >= 90))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_paid_in_90
FROM timed
GROUP BY ALL
