-- Once it has caught up, the stream has staged what a batch run stages.
-- Uses: stg_encounters
SELECT * FROM stg_encounters
