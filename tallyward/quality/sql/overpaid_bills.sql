-- Bills paid above the charge, with the excess.
SELECT
    * EXCLUDE (payment_status),
    (amount_paid - amount_billed)::DECIMAL(20, 2) AS overpayment_amount
FROM billing
WHERE overpayment_amount > 0
