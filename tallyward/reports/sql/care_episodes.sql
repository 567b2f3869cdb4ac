-- Visits numbered by the breaks of over 90 days before them.
-- Uses: staged_visits, stg_billing
WITH gaps AS (
    SELECT
        *,
        visit_date - lag(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) AS gap,
        (SELECT sum(amount_paid) FROM stg_billing WHERE encounter_id = visit.encounter_id) AS paid
    FROM staged_visits AS visit
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90) OVER history AS breaks
    FROM gaps
    WINDOW history AS (PARTITION BY patient_id ORDER BY visit_date)
)
SELECT
    patient_id,
    (breaks + 1)::INT AS episode_no,
    min(visit_date) AS start_date,
    max(visit_date) AS end_date,
    count(*) AS total_encounters,
    count(*) FILTER (missed) AS no_shows,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS total_revenue
FROM numbered
GROUP BY ALL
