-- Each provider's figures, and the means of each visit's payer and type added up.
-- Uses: billed_visits
SELECT
    provider_id,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    sum(usual_payment) AS expected_revenue,
    count(*) FILTER (missed) AS no_shows,
    sum(usually_missed) AS expected_no_shows
FROM (
    SELECT
        *,
        avg(amount_paid) OVER cell AS usual_payment,
        avg(missed::INT) OVER cell AS usually_missed
    FROM billed_visits
    WHERE year = 2023
    WINDOW cell AS (PARTITION BY insurance_type, visit_type)
)
GROUP BY ALL
