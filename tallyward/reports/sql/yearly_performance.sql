-- Volume and revenue per year. Here and in the other statements, a quotient is first cast to
-- nine places, which removes its floating-point error, and only then rounded.
-- Uses: billed_visits
SELECT
    year,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_revenue_per_encounter
FROM billed_visits
GROUP BY ALL
