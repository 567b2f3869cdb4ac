"""Load the raw layer from Parquet, CSV or SQL dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.values import dispatch_by_table, cast_columns, get_raw_value
from tallyward.operators.relational import join_groups, row_counts, union_all
from tallyward.schema import ID, PATIENTS, RAW_TABLES, Table
from tallyward.sources.dump import LINEAGE_COLUMNS, parse_tuples
from tallyward.sources.files import qualify_path
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import SourceError, write_table, write_tables
from tallyward.sources.workspace import materialize

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = [
    *LINEAGE_COLUMNS,
    "table_name",
    "outcome",
    "key",
    "patient_id",
    "text",
]

KEYED_TABLES = [table for table in RAW_TABLES if table.key]
PATIENT_DEPENDENT_TABLES = [table for table in RAW_TABLES if table.requires_patient]


def load_tables(
    spark: SparkSession, source: str, target: str, file_format: str = "parquet"
) -> RawLayer:
    """Copy the five tables, unchanged, from Parquet or CSV into a raw layer."""
    if file_format == "parquet" and qualify_path(spark, source) == qualify_path(
        spark, target
    ):
        raise SourceError(f"Loading {source} into itself would destroy it")
    tables = RawLayer.verified(spark, source, file_format=file_format).tables()
    return RawLayer.of(**write_tables(tables, target))


def export_csv(raw: RawLayer, target: str) -> None:
    """Write the five tables as CSV that round-trips losslessly through ``load_tables``."""
    write_tables(raw.tables(), target, "csv")


def ingest_table(tuples: DataFrame, table: Table, target: str) -> DataFrame:
    """Write and return one table's parseable tuples as typed rows with file and line lineage.

    Keys are not validated. The table's malformed tuples are written to ``unreadable_<table>``.
    """
    parsed_df = materialize(parse_tuples(tuples, [table]))
    valid_df = parsed_df.filter(F.isnull("outcome")).select(
        "file_id", F.col("line_no").cast("int"), *cast_columns(F.col("values"), table)
    )
    malformed_df = parsed_df.filter(F.isnotnull("outcome")).drop("values")
    name = f"ingested_{table.name}"
    return write_tables(
        {name: valid_df, f"unreadable_{table.name}": malformed_df}, target
    )[name]


def load_dump(tuples: DataFrame, target: str) -> DataFrame:
    """Load dump tuples into the five raw tables and quarantine the invalid ones.

    Returns ``table_name, outcome, row_count``, computed from the written tables. Keys are validated
    on a narrow projection; the full rows are only anti-joined against the final quarantine table.
    """
    parsed_df = materialize(_with_keys(parse_tuples(tuples)), partition_by="table_name")
    quarantine_df = write_table(_find_rejected_records(parsed_df), target, QUARANTINE)

    def get_accepted_records(table: Table) -> DataFrame:
        matches_table = F.col("table_name") == table.name
        rejected_df = quarantine_df.filter(matches_table & F.isnull("text")).select(
            LINEAGE_COLUMNS
        )
        valid_df = parsed_df.filter(matches_table & F.isnull("outcome"))
        accepted_df = join_groups(valid_df, rejected_df, LINEAGE_COLUMNS, "left_anti")
        return accepted_df.select(cast_columns(F.col("values"), table))

    written_tables = write_tables(
        {table.name: get_accepted_records(table) for table in RAW_TABLES}, target
    )
    loaded_counts = row_counts(written_tables, "table_name", "row_count").filter(
        F.col("row_count") > 0
    )
    return (
        quarantine_df.groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
        .unionByName(loaded_counts.withColumn("outcome", F.lit("loaded")))
    )


def _with_keys(parsed_df: DataFrame) -> DataFrame:
    """Add the numeric primary ``key`` and ``patient_id`` foreign key; flag null primary keys."""
    values = F.col("values")
    key = dispatch_by_table(
        lambda table: get_raw_value(values, table, table.key), KEYED_TABLES
    )
    patient_id = dispatch_by_table(
        lambda table: get_raw_value(values, table, "patient_id"),
        PATIENT_DEPENDENT_TABLES,
    )
    has_null_key = (
        F.col("table_name").isin([table.name for table in KEYED_TABLES]) & key.isNull()
    )
    return parsed_df.withColumns(
        {
            "key": key.try_cast(ID),
            "patient_id": patient_id.try_cast(ID),
            "outcome": F.coalesce("outcome", F.when(has_null_key, "null_key")),
        }
    )


def _find_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return every rejected tuple with the first rejection reason that applies.

    Tuples that reference an unknown patient are excluded before deduplication, so a later tuple
    with the same primary key can still be loaded.
    """
    valid_df = parsed_df.filter(F.isnull("outcome")).select(QUARANTINE_COLUMNS)
    patient_ids = (
        valid_df.filter(F.col("table_name") == PATIENTS.name)
        .select("key")
        .toDF("patient_id")
    )
    known_patients = patient_ids.distinct().withColumn("known", F.lit(True))
    child_df = join_groups(
        valid_df.filter(F.isnotnull("patient_id")),
        known_patients,
        ["patient_id"],
        "left",
    )
    orphaned_df = child_df.filter(F.isnull("known")).withColumn(
        "outcome", F.lit("unknown_patient")
    )

    keyed_df = union_all(
        [
            valid_df.filter(F.isnull("patient_id")),
            child_df.filter("known").drop("known"),
        ]
    ).filter(F.isnotnull("key"))
    duplicate_keys = (
        keyed_df.groupBy("table_name", "key")
        .agg(
            F.min(F.struct(LINEAGE_COLUMNS)).alias("first_claim"),
            F.count("*").alias("claims"),
        )
        .filter(F.col("claims") > 1)
    )
    duplicates_df = (
        join_groups(keyed_df, duplicate_keys, ["table_name", "key"])
        .filter(F.struct(LINEAGE_COLUMNS) != F.col("first_claim"))
        .withColumn("outcome", F.lit("duplicate_key"))
    )
    rejected_dfs = (
        parsed_df.filter(F.isnotnull("outcome")),
        orphaned_df,
        duplicates_df,
    )
    return union_all(df.select(QUARANTINE_COLUMNS) for df in rejected_dfs)
