-- Each month against the nearest earlier one.
-- Uses: report_year_months
SELECT
    this.*,
    (this.total_revenue - earlier.total_revenue)::DECIMAL(20, 2) AS monthly_change,
    CASE sign(monthly_change) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END
        AS trend
FROM report_year_months AS this
ASOF LEFT JOIN report_year_months AS earlier ON this.month > earlier.month
