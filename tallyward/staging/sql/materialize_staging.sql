-- Storing the staged tables loses and adds no row.
-- Uses: staging_row_counts
SELECT * FROM staging_row_counts
