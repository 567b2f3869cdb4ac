-- Revenue per year and billed payer.
-- Uses: billed_visits
SELECT year, insurance_type, sum(amount_paid)::DECIMAL(20, 2) AS total_revenue
FROM billed_visits
GROUP BY ALL
