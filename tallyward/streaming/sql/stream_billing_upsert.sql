-- Once it has caught up, the copy holds the bills after all changes.
-- Uses: changed_billing
SELECT * FROM changed_billing
