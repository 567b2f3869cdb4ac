-- Tuples per table and outcome.
-- Uses: dump_outcomes
SELECT table_name, outcome, count(*) AS row_count FROM dump_outcomes GROUP BY ALL
