-- The payers of the high utilizers.
-- Uses: high_utilizers
SELECT
    insurance_type,
    count(*) AS patient_count,
    (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_of_high_utilizers
FROM high_utilizers
GROUP BY insurance_type
