-- The difference between two full builds of the staged visits.
-- Uses: stg_encounters, restaged_encounters
SELECT
    if(encounter_id IN (SELECT encounter_id FROM stg_encounters), 'changed', 'added') AS action, *
FROM (SELECT * FROM restaged_encounters EXCEPT SELECT * FROM stg_encounters)
UNION ALL
SELECT 'removed', * FROM stg_encounters ANTI JOIN restaged_encounters USING (encounter_id)
