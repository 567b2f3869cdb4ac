-- Each billed payer's mean payment and its change in revenue.
-- Uses: billed_visits
SELECT
    *,
    (total_revenue - lag(total_revenue) OVER years)::DECIMAL(20, 2) AS revenue_change,
    (100 * total_revenue / nullif(lag(total_revenue) OVER years, 0) - 100)
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS revenue_change_pct
FROM (
    SELECT
        year,
        insurance_type,
        sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
        avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 2) AS revenue_per_encounter
    FROM billed_visits
    GROUP BY ALL
)
WINDOW years AS (PARTITION BY insurance_type ORDER BY year)
