-- Staged encounters with their year and whether they were missed.
-- Uses: stg_encounters
SELECT *, year(visit_date)::INT AS year, show_status IS NOT DISTINCT FROM 'No Show' AS missed
FROM stg_encounters
