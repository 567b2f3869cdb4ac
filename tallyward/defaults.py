"""Default reporting periods. Every function that uses one accepts a parameter to override it."""

from datetime import date

REPORT_YEAR = 2023

# Inclusive date range of the source system snapshot. AS_OF is the day after it ends.
SNAPSHOT_START = date(2021, 1, 1)
SNAPSHOT_END = date(2024, 6, 30)
AS_OF = date(2024, 7, 1)

# Train/test split date: models are trained on data before it and evaluated on the rest.
MODEL_CUTOFF = date(2024, 1, 1)
