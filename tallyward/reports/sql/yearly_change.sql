-- Percent change on the nearest earlier year.
-- Uses: yearly_performance
SELECT
    year,
    total_revenue,
    (100 * total_revenue / nullif(lag(total_revenue) OVER years, 0) - 100)
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS revenue_change_pct,
    total_encounters,
    (100 * total_encounters / lag(total_encounters) OVER years - 100)
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS encounter_change_pct
FROM yearly_performance
WINDOW years AS (ORDER BY year)
