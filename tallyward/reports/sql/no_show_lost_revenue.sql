-- Missed visits, each valued at the mean payment for comparable kept ones.
-- Uses: billed_visits
SELECT
    year,
    department,
    count(*) AS no_shows,
    sum(amount_billed)::DECIMAL(20, 2) AS total_billed,
    sum(amount_paid)::DECIMAL(20, 2) AS total_paid,
    sum(coalesce(usual_payment, 0)) - sum(amount_paid) AS lost_revenue
FROM (
    SELECT *, avg(amount_paid) FILTER (NOT missed) OVER comparable AS usual_payment
    FROM billed_visits
    WINDOW comparable AS (PARTITION BY year, insurance_type, visit_type)
)
WHERE missed
GROUP BY ALL
