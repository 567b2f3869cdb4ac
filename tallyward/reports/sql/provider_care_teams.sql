-- Teams, found by counting the patients of every pair of providers.
-- Uses: staged_visits
WITH RECURSIVE panels AS (
    SELECT provider_id, patient_id, count(*) OVER (PARTITION BY provider_id) AS patient_count
    FROM staged_visits
    GROUP BY provider_id, patient_id
),
links AS (
    SELECT a.provider_id, b.provider_id AS other_id
    FROM panels AS a JOIN panels AS b USING (patient_id)
    WHERE a.provider_id <> b.provider_id
    GROUP BY a.provider_id, b.provider_id, a.patient_count, b.patient_count
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.patient_count, b.patient_count)
),
reached (provider_id, other_id) AS (
    SELECT provider_id, provider_id FROM panels
    UNION
    SELECT reached.provider_id, links.other_id
    FROM reached JOIN links ON links.provider_id = reached.other_id
)
SELECT provider_id, patient_count, coalesce(linked, 0) AS linked_providers, team_id, team_size
FROM (SELECT DISTINCT provider_id, patient_count FROM panels)
LEFT JOIN (SELECT provider_id, count(*) AS linked FROM links GROUP BY ALL) USING (provider_id)
JOIN (
    SELECT provider_id, min(other_id) AS team_id, count(*) AS team_size FROM reached GROUP BY ALL
) USING (provider_id)
