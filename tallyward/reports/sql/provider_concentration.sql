-- Each provider's share of revenue, alone and with all who earned more.
-- Uses: provider_scorecard
SELECT
    provider_name,
    role,
    total_revenue,
    (100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS revenue_pct,
    (100 * sum(total_revenue) OVER so_far / nullif(sum(total_revenue) OVER (), 0))
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS cumulative_pct
FROM provider_scorecard
WINDOW so_far AS (ORDER BY total_revenue DESC, provider_name NULLS FIRST, role NULLS FIRST)
