-- People, found by comparing records in pairs and following every chain.
WITH RECURSIVE details AS (
    SELECT
        patient_id,
        nullif(date_of_birth, DATE '1900-01-01') AS born,
        [
            nullif(upper(trim(replace(detail, '  ', ' '), ' ')), '')
            FOR detail IN [first_name, last_name, city]
        ] AS facts
    FROM patients
),
matches AS (
    SELECT a.patient_id, b.patient_id AS other_id
    FROM details AS a JOIN details AS b USING (born)
    WHERE len([i FOR i IN [1, 2, 3] IF a.facts[i] = b.facts[i]]) >= 2
),
reached (patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT reached.patient_id, matches.other_id
    FROM reached JOIN matches ON matches.patient_id = reached.other_id
)
SELECT patient_id, min(other_id) AS person_id, count(*) AS record_count
FROM reached
GROUP BY patient_id
