-- The raw bills of staged visits by their status.
-- Uses: staged_visits
SELECT
    year,
    insurance_type,
    payment_status,
    count(*) AS bill_count,
    coalesce(sum(amount_billed), 0)::DECIMAL(20, 2) AS total_billed,
    coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS total_paid,
    (100 * count(*) / sum(count(*)) OVER (PARTITION BY year, insurance_type))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_of_bills
FROM staged_visits JOIN billing USING (encounter_id)
GROUP BY year, insurance_type, payment_status
