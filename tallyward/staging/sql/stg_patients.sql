-- All patients, with the city standardised.
SELECT * REPLACE (upper(trim(replace(city, '  ', ' '), ' ')) AS city)
FROM patients
