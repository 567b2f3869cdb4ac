"""Read, validate and write tables stored in a folder as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import compress
from operator import or_
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.schema import AMOUNT, DATE, ID, INT, TEXT, TIMESTAMP, Table
from tallyward.sources.files import PARQUET_COMPRESSION_OPTIONS, join_path, exists

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# "csv" allows multiline values, so each file must be read by a single task. "flat-csv" is the
# same dialect but assumes no multiline values, which makes files splittable.
FORMATS = {"parquet": "parquet", "csv": "csv", "flat-csv": "csv"}
CSV_ROWS_PER_FILE = 1_000_000
CONCURRENT_JOBS = 8

# RFC 4180 quoting with no whitespace trimming. Null is an empty field and the empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A sentinel value for each data type, outside the range of real data.
MISSING_COLUMN_SENTINELS = {
    ID: "-9223372036801234567L",
    INT: "-2147412345",
    TEXT: "'\U0010fffd absent'",
    DATE: "DATE '+99999-01-01'",
    TIMESTAMP: "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
    AMOUNT: "-99912345.67BD",
}


class SourceError(ValueError):
    """A source is missing a declared table or column, or a job would overwrite its own input."""


class IncompleteSourceError(SourceError):
    """A source is missing declared tables or columns.

    ``missing`` maps table names to their missing columns (all of them if the table is missing).
    """

    def __init__(self, message: str, missing: Mapping[str, list[str]]):
        super().__init__(message)
        self.missing = missing


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {list(FORMATS)}"
        )
    return join_path(folder, f"{name}.{FORMATS[file_format]}")


def _build_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    reader = spark.read.format(FORMATS[file_format])
    if FORMATS[file_format] == "csv":
        # Spark reads every field equal to nullValue as null, quoted or not. With a value that never
        # occurs in the data, only unquoted empty fields are null and "" stays the empty string.
        reader = reader.option("multiLine", file_format == "csv").options(
            **CSV_DIALECT,
            nullValue=uuid.uuid4().hex,
            enforceSchema="false",
            mode="FAILFAST",
        )
    return reader


def read_table(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Lazily read a table with its declared schema, without triggering a Spark job."""
    path = table_path(folder, table.name, file_format)
    return _build_reader(spark, file_format).schema(table.schema).load(path)


def verify_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[Table],
    file_format: str = "parquet",
) -> None:
    """Raise an error listing all missing tables and columns. A scan would silently return nulls."""

    def get_stored_columns(table: Table) -> list[str]:
        path = table_path(folder, table.name, file_format)
        if not exists(spark, path):
            return []
        try:
            columns = _build_reader(spark, file_format).load(path).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
        incomplete_columns = (
            _find_columns_missing_from_any_file(spark, path, table)
            if file_format == "parquet"
            else []
        )
        return [column for column in columns if column not in incomplete_columns]

    missing, errors = {}, []
    for table, stored_columns in zip(
        tables, run_concurrently(spark, get_stored_columns, tables)
    ):
        if missing_columns := [
            column for column in table.columns if column not in stored_columns
        ]:
            missing[table.name] = missing_columns
            reason = (
                f"lacks the columns {', '.join(missing_columns)}"
                if stored_columns
                else "is missing"
            )
            errors.append(f"Table {table.name} {reason}.")
    if missing:
        raise IncompleteSourceError(
            f"{folder} is incomplete. {' '.join(errors)}", missing
        )


def _find_columns_missing_from_any_file(
    spark: SparkSession, path: str, table: Table
) -> list[str]:
    """Return the columns missing from at least one of a table's Parquet files.

    The inferred schema reflects only the first file, so each column gets a sentinel default that
    Spark fills in where a file lacks the column. The statistics of all other files rule out the
    sentinel, so little more than their footers is read.
    """
    sentinels = {
        field.name: MISSING_COLUMN_SENTINELS.get(field.dtype) for field in table.fields
    }
    sentinel_schema = StructType()
    for field in (field for field in table.fields if sentinels[field.name]):
        sentinel_schema.add(
            field.name, field.dtype, metadata={"EXISTS_DEFAULT": sentinels[field.name]}
        )
    is_missing = [
        F.col(name) == F.expr(sentinels[name]) for name in sentinel_schema.names
    ]
    incomplete_df = (
        spark.read.schema(sentinel_schema).parquet(path).filter(reduce(or_, is_missing))
    )
    return list(
        compress(
            sentinel_schema.names,
            incomplete_df.agg(*map(F.bool_or, is_missing)).first(),
        )
    )


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as a table, overwriting any existing or partial output, and read it back."""
    path = table_path(folder, name, file_format)
    writer = df.write.option("partitionOverwriteMode", "static")
    if FORMATS[file_format] == "csv":
        writer = writer.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    else:
        writer = writer.options(**PARQUET_COMPRESSION_OPTIONS)
    writer.save(path, FORMATS[file_format], "overwrite", partition_by)
    log.info("Wrote %s", path)
    return _build_reader(df.sparkSession, file_format).schema(df.schema).load(path)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write several independent tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    written_tables = run_concurrently(
        spark, lambda name: write_table(tables[name], folder, name, file_format), tables
    )
    return dict(zip(tables, written_tables))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
