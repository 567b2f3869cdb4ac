-- Providers ranked by billed visits.
-- Uses: provider_scorecard
SELECT
    provider_name,
    role,
    total_encounters,
    (rank() OVER busiest_first)::INT AS volume_rank,
    (dense_rank() OVER busiest_first)::INT AS volume_dense_rank
FROM provider_scorecard
WINDOW busiest_first AS (ORDER BY total_encounters DESC)
