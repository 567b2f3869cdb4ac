-- The report year's figures per provider name and role.
-- Uses: billed_visits, named_providers
SELECT
    provider_name,
    role,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 2) AS revenue_per_encounter,
    (100 * avg(missed::INT))::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate
FROM billed_visits JOIN named_providers USING (provider_id)
WHERE year = 2023
GROUP BY ALL
