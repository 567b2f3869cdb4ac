-- Each patient in the higher of the tiers that their rate and their absence reach.
-- Uses: patient_attendance
SELECT *, ['Low Risk', 'Medium Risk', 'High Risk'][1 + greatest(
    (no_show_rate > 15)::INT + (no_show_rate > 30)::INT,
    (days_since_last_visit > 300)::INT + (days_since_last_visit > 500)::INT
)] AS risk_classification
FROM patient_attendance
