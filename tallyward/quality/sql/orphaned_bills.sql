-- Bills of no recorded encounter.
SELECT billing.* EXCLUDE (payment_status) FROM billing ANTI JOIN encounters USING (encounter_id)
