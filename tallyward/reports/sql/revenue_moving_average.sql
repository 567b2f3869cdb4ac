-- Each month with the mean of the last three.
-- Uses: report_year_months
SELECT
    *,
    (avg(total_revenue) OVER (ORDER BY month ROWS 2 PRECEDING))
        ::DECIMAL(30, 6)::DECIMAL(20, 2) AS moving_avg
FROM report_year_months
