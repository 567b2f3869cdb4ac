-- The mean of the days since each provider's previous visit.
-- Uses: staged_visits, named_providers
SELECT provider_name, avg(gap)::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_days_between_visits
FROM (
    SELECT provider_id, visit_date - lag(visit_date) OVER schedule AS gap
    FROM staged_visits
    WHERE year = 2023
    WINDOW schedule AS (PARTITION BY provider_id ORDER BY visit_date)
) JOIN named_providers USING (provider_id)
GROUP BY ALL
HAVING count(gap) > 0
