"""Data cleaning rules shared by the batch, incremental and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.text import standardize
from tallyward.operators.sizing import join_repartitioned, estimate_partitions
from tallyward.operators.skew import Step, estimated_bytes, join_skewed, apply_per_key
from tallyward.session import get_broadcast_threshold, get_shuffle_partitions
from tallyward.sources.workspace import materialize

# Deduplication key: encounters that match on these columns are repeated imports of one visit.
VISIT_KEY = ["patient_id", "provider_id", "visit_date"]

NO_SHOW = "No Show"


def join_patients(
    encounters: DataFrame,
    patients: DataFrame,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join encounters to patients (many-to-one), handling skew on ``patient_id``."""
    return join_skewed(
        encounters,
        patients,
        ["patient_id"],
        how,
        spread_by="encounter_id",
        sample_from=sample_from,
        sized=True,
    )


def join_encounters(
    billing: DataFrame,
    encounters: DataFrame,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join bills to encounters (many-to-one), handling skew on ``encounter_id``."""
    return join_skewed(
        billing,
        encounters,
        ["encounter_id"],
        how,
        spread_by="billing_id",
        sample_from=sample_from,
        sized=True,
    )


def per_patient(
    visits: DataFrame, transform: Step, encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Apply a per-patient transformation to ``visits``, keeping tasks small.

    ``encounters`` and ``patients`` are the tables that ``visits`` was derived from.
    """
    spark = visits.sparkSession
    num_partitions = estimate_partitions(encounters)
    if num_partitions and estimated_bytes(_intakes(patients)) > get_broadcast_threshold(
        spark
    ):
        # A shuffle join uses at least this many partitions. Matching it lets Spark reuse its shuffle.
        num_partitions = max(num_partitions, get_shuffle_partitions(spark))
    return apply_per_key(
        visits,
        ["patient_id"],
        transform,
        sample_from=encounters,
        partitions=num_partitions,
    )


def _intakes(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id", "intake_date")


def stage_patients(patients: DataFrame) -> DataFrame:
    """Return all patients with standardized city names."""
    return patients.withColumn("city", standardize("city"))


def filter_eligible_visits(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Keep encounters that have a provider and occur on or after a known patient's intake date.

    The filter depends only on the visit key, so deduplication can run before or after it.
    Deduplicating afterwards reuses the join's shuffle by patient.
    """
    encounters_with_provider = encounters.filter(F.isnotnull("provider_id"))
    return (
        join_patients(
            encounters_with_provider, _intakes(patients), sample_from=encounters
        )
        .filter(F.col("visit_date") >= F.col("intake_date"))
        .select(encounters.columns)
    )


def stage_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Deduplicate eligible encounters, keeping the lowest ``encounter_id`` for each visit.

    For patients with very many encounters, Spark also applies the window group limit before the
    shuffle, so the rows of a heavily duplicated visit are not all sent to one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(VISIT_KEY).orderBy("encounter_id")
    )

    def deduplicate(visits: DataFrame) -> DataFrame:
        ranked_visits = visits.withColumn("import_no", row_number)
        return ranked_visits.filter(F.col("import_no") == 1).drop("import_no")

    return per_patient(
        filter_eligible_visits(encounters, patients), deduplicate, encounters, patients
    )


def first_imports(encounters: DataFrame) -> DataFrame:
    """Deduplicate encounters by aggregation, keeping the lowest ``encounter_id`` for each visit.

    Unlike the window in ``stage_encounters``, this works on streams and needs no sort unless string
    columns are read. Each column is aggregated separately so that unused ones can be pruned; unique
    ids ensure that all values come from the same row.
    """
    value_columns = [
        name for name in encounters.columns if name not in (*VISIT_KEY, "encounter_id")
    ]
    return (
        encounters.groupBy(VISIT_KEY)
        .agg(
            *(F.min_by(name, "encounter_id").alias(name) for name in value_columns),
            F.min("encounter_id").alias("encounter_id"),
        )
        .select(encounters.columns)
    )


def with_no_show(encounters: DataFrame) -> DataFrame:
    """Add the ``no_show`` flag. A null status does not count as a no-show."""
    return encounters.withColumn("no_show", F.col("show_status").eqNullSafe(NO_SHOW))


def staged_visits(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the ``stage_encounters`` rows with ``no_show``, for reports that read few columns."""
    eligible_visits = with_no_show(filter_eligible_visits(encounters, patients))
    return per_patient(eligible_visits, first_imports, encounters, patients)


def has_valid_amounts() -> Column:
    """Check that a bill was not overpaid. The result is null (invalid) if either amount is null."""
    return F.col("amount_paid") <= F.col("amount_billed")


def stage_billing(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Keep bills with valid amounts whose encounter exists in the raw layer, staged or not.

    For large tables, only the encounter ids are shuffled to find the unmatched ones. As long as
    those are few enough to broadcast, the bills themselves are not shuffled.
    """
    valid_bills = billing.filter(has_valid_amounts())
    encounter_ids = encounters.select("encounter_id")
    if not (num_partitions := estimate_partitions(billing, encounters)):
        return join_encounters(valid_bills, encounter_ids, "left_semi", billing).select(
            billing.columns
        )
    join_keys = ["encounter_id"]
    bills_with_encounter_id = valid_bills.dropna(subset=join_keys)

    def select_distinct_ids(bills: DataFrame) -> DataFrame:
        return bills.select(join_keys).distinct()

    referenced_ids = apply_per_key(
        bills_with_encounter_id,
        join_keys,
        select_distinct_ids,
        sample_from=billing,
        partitions=num_partitions,
    )
    unmatched_ids = materialize(
        join_repartitioned(
            referenced_ids, encounter_ids, join_keys, "left_anti", num_partitions
        )
    )
    return join_encounters(
        bills_with_encounter_id, unmatched_ids, "left_anti", billing
    ).select(billing.columns)


def join_visits_to_bills(visits: DataFrame, billing: DataFrame) -> DataFrame:
    """Join visits to bills with valid amounts, returning one row per bill.

    ``insurance_type`` is the billed payer. The inner join drops orphaned bills, so ``billing`` may
    be raw or staged.
    """
    return join_encounters(
        billing.filter(has_valid_amounts()), visits, sample_from=billing
    )
