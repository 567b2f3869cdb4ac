-- Defective encounters per month and department.
-- Uses: judged_encounters, overpaid_bills
SELECT
    date_trunc('month', visit_date)::DATE AS month_start,
    department,
    count(*) AS total_encounters,
    count(*) FILTER (unassigned) AS missing_provider,
    count(*) FILTER (early) AS before_intake,
    count(*) FILTER (repeated) AS duplicates,
    count(*) FILTER (paid_too_much) AS overpaid,
    count(*) FILTER (unassigned OR early OR repeated OR paid_too_much) AS flagged
FROM (
    SELECT *, encounter_id IN (SELECT encounter_id FROM overpaid_bills) AS paid_too_much
    FROM judged_encounters
)
GROUP BY ALL
