-- Twenty steps of PageRank. A provider without handoffs gets an edge to every provider.
-- Uses: staged_visits
WITH RECURSIVE handoffs AS (
    SELECT provider_id AS giver, lead(provider_id) OVER history AS taker
    FROM staged_visits
    WINDOW history AS (PARTITION BY patient_id ORDER BY visit_date, encounter_id)
    QUALIFY giver <> taker
),
nodes AS (
    SELECT
        provider_id,
        (SELECT count(*) FROM handoffs WHERE taker = provider_id) AS handoffs_in,
        (SELECT count(*) FROM handoffs WHERE giver = provider_id) AS handoffs_out,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT provider_id FROM staged_visits)
),
moves AS (
    SELECT giver, taker, 1 / handoffs_out AS part, n FROM handoffs JOIN nodes ON giver = provider_id
    UNION ALL
    SELECT provider_id, unnest((SELECT list(provider_id) FROM nodes)), 1 / n, n
    FROM nodes WHERE handoffs_out = 0
    UNION ALL
    SELECT provider_id, provider_id, 0, n FROM nodes
),
scores (step, provider_id, score) AS (
    SELECT 0, provider_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, taker, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN moves ON giver = provider_id
    WHERE step < 20
    GROUP BY step, taker, n
)
SELECT provider_id, handoffs_in, handoffs_out, score
FROM nodes JOIN scores USING (provider_id)
WHERE step = 20
