"""Pre-load validation of an all-string export against the declared keys and column types.

An export has one row per record: its ``table_name`` and its ``field_values`` in column order.
Records from unknown tables, or with the wrong number of values, are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import (
    has_expected_column_count,
    find_invalid_columns,
    dispatch_by_table,
    get_raw_value,
)
from tallyward.operators.relational import fill_missing_labels
from tallyward.schema import PATIENTS, RAW_TABLES, Table

COLUMN_KEY = ["table_name", "column_name"]


def _filter_export_records(export: DataFrame, tables: Sequence[Table]) -> DataFrame:
    is_selected_table = F.col("table_name").isin([table.name for table in tables])
    return export.filter(
        is_selected_table & has_expected_column_count(F.col("field_values"))
    )


def check_primary_keys(export: DataFrame) -> DataFrame:
    """Count null-key records and duplicated key values for each table with a primary key."""
    keyed_tables = [table for table in RAW_TABLES if table.key]
    primary_key = dispatch_by_table(
        lambda table: get_raw_value(F.col("field_values"), table, table.key),
        keyed_tables,
    )
    violation_counts = (
        _filter_export_records(export, keyed_tables)
        .groupBy("table_name", primary_key.alias("key"))
        .count()
        .groupBy("table_name")
        .agg(
            F.sum(F.when(F.isnull("key"), F.col("count"))).alias("null_keys"),
            F.count_if(F.isnotnull("key") & (F.col("count") > 1)).alias(
                "duplicate_keys"
            ),
        )
    )
    return fill_missing_labels(
        violation_counts, ["table_name"], [(table.name,) for table in keyed_tables]
    )


def check_foreign_keys(export: DataFrame) -> DataFrame:
    """Count the records in each child table that reference a patient missing from the export.

    Parent and child rows are counted per id in a single pass, which avoids a skew-prone join.
    """
    child_tables = [table for table in RAW_TABLES if table.requires_patient]
    tables = [PATIENTS, *child_tables]
    patient_id = dispatch_by_table(
        lambda table: get_raw_value(F.col("field_values"), table, "patient_id"), tables
    )
    violation_counts = (
        _filter_export_records(export, tables)
        .groupBy(patient_id.alias("patient_id"))
        .agg(
            *(
                F.count_if(F.col("table_name") == table.name).alias(table.name)
                for table in tables
            )
        )
        .filter(F.isnotnull("patient_id") & (F.col(PATIENTS.name) == 0))
        .unpivot([], [table.name for table in child_tables], "table_name", "rows")
        .groupBy("table_name", F.lit("patient_id").alias("column_name"))
        .agg(F.sum("rows").alias("orphan_rows"))
    )
    return fill_missing_labels(
        violation_counts,
        COLUMN_KEY,
        [(table.name, "patient_id") for table in child_tables],
    )


def find_invalid_values(export: DataFrame) -> DataFrame:
    """Return one row per invalid value, with its source record and ``column_name``."""
    invalid_column = F.explode(find_invalid_columns(F.col("field_values")))
    return _filter_export_records(export, RAW_TABLES).withColumn(
        "column_name", invalid_column
    )


def check_column_types(export: DataFrame) -> DataFrame:
    """Count the values in each declared column that are too long or have the wrong type."""
    violation_counts = (
        find_invalid_values(export)
        .groupBy(COLUMN_KEY)
        .agg(F.count("*").alias("bad_rows"))
    )
    declared_columns = [
        (table.name, column) for table in RAW_TABLES for column in table.columns
    ]
    return fill_missing_labels(violation_counts, COLUMN_KEY, declared_columns)
