-- Staged visits once per problem with their raw bills.
-- Uses: staged_visits
WITH checked AS (
    SELECT
        encounter_id,
        unnest([
            CASE WHEN count(billing_id) = 0 THEN 'unbilled' END,
            CASE WHEN count(billing_id) > 1 THEN 'multiple_bills' END,
            CASE WHEN bool_or(billing.insurance_type <> patients.insurance_type)
                THEN 'payer_mismatch' END,
            CASE WHEN bool_or(missed AND amount_paid > 0) THEN 'paid_no_show' END
        ]) AS issue,
        count(billing_id) AS bill_count,
        coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS total_paid
    FROM staged_visits JOIN patients USING (patient_id) LEFT JOIN billing USING (encounter_id)
    GROUP BY encounter_id
)
SELECT * FROM checked WHERE issue IS NOT NULL
