-- Monthly revenue from two full builds, before and after the changes.
-- Uses: billed_visits, restaged_encounters, changed_billing
SELECT
    date_trunc('month', visit_date)::DATE AS month_start,
    insurance_type,
    count(*) FILTER (NOT restated) AS encounters_before,
    count(*) FILTER (restated) AS encounters_after,
    coalesce(sum(amount_paid) FILTER (NOT restated), 0)::DECIMAL(20, 2) AS revenue_before,
    coalesce(sum(amount_paid) FILTER (restated), 0)::DECIMAL(20, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(20, 2) AS revenue_change
FROM (
    SELECT false AS restated, visit_date, insurance_type, amount_paid FROM billed_visits
    UNION ALL
    SELECT true, visit_date, insurance_type, amount_paid
    FROM restaged_encounters JOIN changed_billing USING (encounter_id)
    WHERE amount_billed >= amount_paid
)
GROUP BY month_start, insurance_type
