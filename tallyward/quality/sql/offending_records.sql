-- Every record once per defect that it has.
-- Uses: judged_encounters, overpaid_bills, orphaned_bills
SELECT 'missing_provider' AS issue, 'encounters' AS table_name, encounter_id AS record_id
FROM judged_encounters WHERE unassigned
UNION ALL
SELECT 'visit_before_intake', 'encounters', encounter_id FROM judged_encounters WHERE early
UNION ALL
SELECT 'duplicate_encounter', 'encounters', encounter_id FROM judged_encounters WHERE repeated
UNION ALL
SELECT 'overpaid_bill', 'billing', billing_id FROM overpaid_bills
UNION ALL
SELECT 'orphaned_bill', 'billing', billing_id FROM orphaned_bills
UNION ALL
SELECT 'city_format', 'patients', patient_id
FROM patients
WHERE city <> array_to_string(
    [
        upper(word[1]) || lower(word[2:])
        FOR word IN string_split(trim(replace(city, '  ', ' '), ' '), ' ')
    ],
    ' '
)
