-- Bills of recorded encounters that were not paid above the charge.
SELECT billing.*
FROM billing SEMI JOIN encounters USING (encounter_id)
WHERE amount_billed >= amount_paid
