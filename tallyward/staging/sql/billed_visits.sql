-- Each staged visit once per staged bill.
-- Uses: staged_visits, stg_billing
SELECT * FROM staged_visits JOIN stg_billing USING (encounter_id)
