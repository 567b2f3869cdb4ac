-- The change in revenue from 2022 to 2023, split into volume and yield.
-- Uses: billed_visits
SELECT
    *,
    CASE WHEN base_encounters = 0 THEN report_revenue
        ELSE ((report_encounters - base_encounters) * base_revenue / base_encounters)
            ::DECIMAL(30, 8)::DECIMAL(20, 2)
    END AS volume_effect,
    (report_revenue - base_revenue - volume_effect)::DECIMAL(20, 2) AS yield_effect
FROM (
    SELECT
        insurance_type,
        visit_type,
        count(*) FILTER (year = 2022) AS base_encounters,
        count(*) FILTER (year = 2023) AS report_encounters,
        coalesce(sum(amount_paid) FILTER (year = 2022), 0)::DECIMAL(20, 2) AS base_revenue,
        coalesce(sum(amount_paid) FILTER (year = 2023), 0)::DECIMAL(20, 2) AS report_revenue
    FROM billed_visits
    WHERE year IN (2022, 2023)
    GROUP BY ALL
)
