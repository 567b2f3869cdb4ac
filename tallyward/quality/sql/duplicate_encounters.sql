-- Visits imported more than once: the first import and its repeats.
-- Uses: judged_encounters
SELECT patient_id, provider_id, visit_date, 1 + count(*) AS occurrence_count
FROM judged_encounters
WHERE repeated
GROUP BY ALL
