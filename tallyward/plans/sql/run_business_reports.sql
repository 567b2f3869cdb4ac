-- The rows and summed revenue of each standard report.
-- Uses: yearly_performance, revenue_by_payer_year, provider_scorecard, patient_retention
-- Uses: top_patients, no_show_by_referral, provider_visit_gaps, discharge_breakdown
-- Uses: monthly_running_revenue, revenue_by_city, revenue_by_diagnosis, monthly_revenue_change
-- Uses: patient_risk, high_utilizers
SELECT report, row_count, revenue::DECIMAL(20, 2) AS revenue_total FROM (
    SELECT 'yearly_performance', count(*), sum(total_revenue) FROM yearly_performance
    UNION ALL
    SELECT 'revenue_by_payer_year', count(*), sum(total_revenue) FROM revenue_by_payer_year
    UNION ALL
    SELECT 'provider_scorecard', count(*), sum(total_revenue) FROM provider_scorecard
    UNION ALL
    SELECT 'patient_retention', count(*), NULL FROM patient_retention
    UNION ALL
    SELECT 'top_patients', count(*), sum(total_revenue) FROM top_patients
    UNION ALL
    SELECT 'no_show_by_referral', count(*), NULL FROM no_show_by_referral
    UNION ALL
    SELECT 'provider_visit_gaps', count(*), NULL FROM provider_visit_gaps
    UNION ALL
    SELECT 'discharge_breakdown', count(*), NULL FROM discharge_breakdown
    UNION ALL
    SELECT 'monthly_running_revenue', count(*), sum(total_revenue) FROM monthly_running_revenue
    UNION ALL
    SELECT 'revenue_by_city', count(*), sum(total_revenue) FROM revenue_by_city
    UNION ALL
    SELECT 'revenue_by_diagnosis', count(*), sum(total_revenue) FROM revenue_by_diagnosis
    UNION ALL
    SELECT 'monthly_revenue_change', count(*), sum(total_revenue) FROM monthly_revenue_change
    UNION ALL
    SELECT 'patient_risk', count(*), NULL FROM patient_risk
    UNION ALL
    SELECT 'high_utilizers', count(*), NULL FROM high_utilizers
) AS totals (report, row_count, revenue)
