-- Each patient's codes joined to one another.
WITH coded AS (
    SELECT patient_id, icd_code, count(*) OVER (PARTITION BY icd_code) AS carriers
    FROM diagnoses
    WHERE patient_id IS NOT NULL AND icd_code IS NOT NULL
    GROUP BY patient_id, icd_code
)
SELECT
    a.icd_code AS code_a,
    b.icd_code AS code_b,
    count(*) AS patient_count,
    a.carriers AS patients_a,
    b.carriers AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM coded) / (a.carriers * b.carriers) AS lift
FROM coded AS a JOIN coded AS b ON a.patient_id = b.patient_id AND a.icd_code < b.icd_code
GROUP BY a.icd_code, b.icd_code, a.carriers, b.carriers
