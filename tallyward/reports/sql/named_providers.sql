-- The staff list with full names.
SELECT provider_id, first_name || ' ' || last_name AS provider_name, role FROM providers
