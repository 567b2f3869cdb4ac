-- The two halves of the report year.
-- Uses: report_year_months
SELECT
    CASE WHEN month <= 6 THEN 'first' ELSE 'second' END AS period,
    sum(total_revenue)::DECIMAL(20, 2) AS total_revenue,
    (100 * sum(total_revenue) / nullif((SELECT sum(total_revenue) FROM report_year_months), 0))
        ::DECIMAL(30, 9)::DECIMAL(20, 1) AS pct_of_year
FROM report_year_months
GROUP BY period
