-- Monthly revenue after all visits and bills have arrived.
-- Uses: billed_visits
SELECT
    date_trunc('month', visit_date)::DATE AS month_start,
    insurance_type,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue
FROM billed_visits
GROUP BY ALL
