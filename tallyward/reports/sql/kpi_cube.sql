-- Key figures for all subtotals of year, billed payer and department.
-- Uses: billed_visits
SELECT
    grouping(year, insurance_type, department)::INT AS rollup_level,
    year,
    insurance_type,
    department,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS patient_count,
    sum(amount_billed)::DECIMAL(20, 2) AS total_billed,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    (100 * sum(amount_paid) / nullif(sum(amount_billed), 0))
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS collection_rate,
    (100 * avg(missed::INT))::DECIMAL(30, 9)::DECIMAL(4, 1) AS no_show_rate
FROM billed_visits
GROUP BY CUBE (year, insurance_type, department)
HAVING count(*) > 0
