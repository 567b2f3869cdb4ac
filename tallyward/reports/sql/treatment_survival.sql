-- The Kaplan-Meier estimate of time in care.
WITH stays AS (
    SELECT
        insurance_type,
        coalesce(discharge_date <= DATE '2024-06-30', false) AS ended,
        (if(ended, discharge_date, DATE '2024-06-30') - intake_date)::INT AS days_in_care
    FROM patients
    WHERE intake_date <= DATE '2024-06-30'
      AND (discharge_date IS NULL OR discharge_date >= intake_date)
),
steps AS (
    SELECT insurance_type, days_in_care, at_risk, count(*) AS discharged
    FROM (
        SELECT *, count(*) OVER (PARTITION BY insurance_type ORDER BY days_in_care DESC) AS at_risk
        FROM stays
    )
    WHERE ended
    GROUP BY ALL
)
SELECT *, product(1 - discharged / at_risk) OVER so_far AS survival
FROM steps
WINDOW so_far AS (PARTITION BY insurance_type ORDER BY days_in_care)
