-- The number of records with each defect.
-- Uses: offending_records
SELECT issue, count(record_id) AS record_count
FROM unnest([
    'missing_provider', 'visit_before_intake', 'duplicate_encounter',
    'overpaid_bill', 'orphaned_bill', 'city_format'
]) AS issues (issue)
LEFT JOIN offending_records USING (issue)
GROUP BY issue
