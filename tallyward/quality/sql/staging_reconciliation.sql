-- Raw visits and bills by the first rule that removes them.
-- Uses: judged_encounters
WITH visits AS (
    SELECT encounter_id, CASE
        WHEN unknown_patient THEN 'unknown_patient'
        WHEN unassigned THEN 'missing_provider'
        WHEN visit_date IS NULL OR intake_date IS NULL THEN 'missing_date'
        WHEN early THEN 'visit_before_intake'
        WHEN repeated THEN 'duplicate_encounter'
        ELSE 'staged'
    END AS outcome
    FROM judged_encounters
),
bills AS (
    SELECT amount_paid, CASE
        WHEN visits.outcome IS NULL THEN 'orphaned_bill'
        WHEN amount_paid IS NULL OR amount_billed IS NULL THEN 'missing_amount'
        WHEN amount_paid > amount_billed THEN 'overpaid_bill'
        WHEN visits.outcome <> 'staged' THEN 'visit_not_staged'
        ELSE 'reported'
    END AS outcome
    FROM billing LEFT JOIN visits USING (encounter_id)
)
SELECT 'billing' AS table_name, outcome, count(*) AS row_count,
    sum(amount_paid)::DECIMAL(20, 2) AS total_paid
FROM bills GROUP BY outcome
UNION ALL
SELECT 'encounters', outcome, count(*), NULL FROM visits GROUP BY outcome
