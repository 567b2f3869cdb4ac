-- The stored review list holds every offending record.
-- Uses: offending_records
SELECT * FROM offending_records
