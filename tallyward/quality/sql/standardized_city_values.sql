-- The spellings left after standardisation.
-- Uses: stg_patients
SELECT city AS city_standardized FROM stg_patients GROUP BY city
