-- One record per patient, each figure looked up on its own.
-- Uses: staged_visits, billed_visits
SELECT
    patient_id,
    insurance_type,
    (SELECT count(*) FROM staged_visits WHERE patient_id = this.patient_id) AS total_encounters,
    (SELECT count(*) FROM staged_visits WHERE patient_id = this.patient_id AND missed) AS no_shows,
    (SELECT min(visit_date) FROM staged_visits WHERE patient_id = this.patient_id) AS first_visit,
    (SELECT max(visit_date) FROM staged_visits WHERE patient_id = this.patient_id) AS last_visit,
    (
        SELECT provider_id FROM staged_visits WHERE patient_id = this.patient_id
        GROUP BY provider_id ORDER BY count(*) DESC, provider_id LIMIT 1
    ) AS main_provider_id,
    (
        SELECT coalesce(sum(amount_paid), 0) FROM billed_visits WHERE patient_id = this.patient_id
    )::DECIMAL(20, 2) AS total_revenue,
    (
        SELECT count(DISTINCT icd_code) FROM diagnoses WHERE patient_id = this.patient_id
    ) AS diagnosis_count
FROM patients AS this
