-- Discharge reasons per year and payer.
SELECT
    discharge_year,
    insurance_type,
    discharge_reason,
    count(*) AS patient_count,
    (100 * count(*) / sum(count(*)) OVER (PARTITION BY discharge_year, insurance_type))
        ::DECIMAL(30, 9)::DECIMAL(4, 1) AS pct_of_discharged,
    (avg(stay) FILTER (stay >= 0))::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_days_in_care
FROM (
    SELECT *, year(discharge_date)::INT AS discharge_year, discharge_date - intake_date AS stay
    FROM patients
    WHERE discharge_reason IS NOT NULL
)
GROUP BY discharge_year, insurance_type, discharge_reason
