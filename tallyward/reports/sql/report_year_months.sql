-- Revenue per month of the report year.
-- Uses: billed_visits
SELECT month(visit_date)::INT AS month, sum(amount_paid)::DECIMAL(20, 2) AS total_revenue
FROM billed_visits
WHERE year = 2023
GROUP BY ALL
