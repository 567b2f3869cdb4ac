-- In a streak, a visit's place among all visits and among missed ones differ by a constant.
-- Uses: staged_visits
SELECT
    patient_id,
    arg_min(encounter_id, place) AS first_encounter_id,
    min(visit_date) AS start_date,
    max(visit_date) AS end_date,
    count(*) AS streak_length,
    max(place) = max(visits) AS is_open
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY patient_id) AS visits,
        row_number() OVER (PARTITION BY patient_id ORDER BY visit_date, encounter_id) AS place,
        row_number() OVER (PARTITION BY patient_id, missed ORDER BY visit_date, encounter_id)
            AS place_in_kind
    FROM staged_visits
)
WHERE missed
GROUP BY patient_id, place - place_in_kind
HAVING count(*) >= 3
