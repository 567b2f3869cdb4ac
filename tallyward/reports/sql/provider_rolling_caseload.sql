-- Each working day joined to the provider's visits of the last 90 days.
-- Uses: staged_visits
SELECT workday.*, count(DISTINCT recent.patient_id) AS caseload
FROM (
    SELECT provider_id, visit_date, count(*) AS day_encounters FROM staged_visits GROUP BY ALL
) AS workday
JOIN staged_visits AS recent
    ON recent.provider_id = workday.provider_id
    AND recent.visit_date BETWEEN workday.visit_date - 89 AND workday.visit_date
GROUP BY workday.provider_id, workday.visit_date, workday.day_encounters
