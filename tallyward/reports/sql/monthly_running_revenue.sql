-- Each month with the sum of all months up to it.
-- Uses: report_year_months
SELECT this.*, sum(earlier.total_revenue)::DECIMAL(20, 2) AS running_total
FROM report_year_months AS this JOIN report_year_months AS earlier ON earlier.month <= this.month
GROUP BY this.month, this.total_revenue
