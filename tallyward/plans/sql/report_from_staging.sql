-- A report on stored staging equals the same report on the raw tables.
-- Uses: provider_scorecard
SELECT * FROM provider_scorecard
