-- The yearly report over the rows that the dump files load.
-- Uses: dump_outcomes
WITH loaded AS (SELECT * FROM dump_outcomes WHERE outcome = 'loaded'),
intakes AS (
    SELECT TRY_CAST(cells[1] AS BIGINT) AS patient_id, TRY_CAST(cells[9] AS DATE) AS intake_date
    FROM loaded WHERE table_name = 'patients'
),
visits AS (
    SELECT
        min(TRY_CAST(cells[1] AS BIGINT)) AS encounter_id,
        TRY_CAST(cells[2] AS BIGINT) AS patient_id,
        TRY_CAST(cells[3] AS BIGINT) AS provider_id,
        TRY_CAST(cells[4] AS DATE) AS visit_date
    FROM loaded WHERE table_name = 'encounters'
    GROUP BY ALL
),
bills AS (
    SELECT
        TRY_CAST(cells[2] AS BIGINT) AS encounter_id,
        TRY_CAST(cells[4] AS DECIMAL(10, 2)) AS amount_billed,
        TRY_CAST(cells[5] AS DECIMAL(10, 2)) AS amount_paid
    FROM loaded WHERE table_name = 'billing'
)
SELECT
    year(visit_date)::INT AS year,
    count(*) AS total_encounters,
    sum(amount_paid)::DECIMAL(20, 2) AS total_revenue,
    avg(amount_paid)::DECIMAL(30, 9)::DECIMAL(20, 1) AS avg_revenue_per_encounter
FROM visits JOIN intakes USING (patient_id) JOIN bills USING (encounter_id)
WHERE provider_id IS NOT NULL AND intake_date <= visit_date AND amount_billed >= amount_paid
GROUP BY ALL
