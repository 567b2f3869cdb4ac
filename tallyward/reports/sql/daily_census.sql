-- Every day of each payer joined to the stays that cover it.
WITH stays AS (
    SELECT * FROM patients
    WHERE intake_date IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= intake_date)
),
calendar AS (
    SELECT
        unnest(generate_series(DATE '2021-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
            AS census_date,
        insurance_type
    FROM (SELECT DISTINCT insurance_type FROM stays)
)
SELECT
    census_date,
    calendar.insurance_type,
    count(patient_id) AS active_patients,
    count(*) FILTER (intake_date = census_date) AS intakes,
    count(*) FILTER (discharge_date = census_date) AS discharges
FROM calendar LEFT JOIN stays
    ON stays.insurance_type IS NOT DISTINCT FROM calendar.insurance_type
    AND census_date BETWEEN intake_date AND coalesce(discharge_date, DATE '2024-06-30')
GROUP BY ALL
