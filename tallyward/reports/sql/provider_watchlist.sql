-- Providers far above their expected no-shows and below their expected revenue.
-- Uses: provider_case_mix, named_providers
SELECT
    provider_id,
    provider_name,
    total_encounters,
    (100 * no_shows / total_encounters)::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate,
    (no_shows - expected_no_shows) / sqrt(no_shows + 3) AS no_show_score,
    expected_revenue - total_revenue AS revenue_shortfall
FROM provider_case_mix LEFT JOIN named_providers USING (provider_id)
WHERE no_show_score > 2 AND revenue_shortfall >= 0.005
