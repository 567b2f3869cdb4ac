"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.schema import Table
from tallyward.sources.files import join_path, exists
from tallyward.sources.stored import AppendTable
from tallyward.sources.tables import read_table, verify_tables
from tallyward.sources.workspace import materialize

REPLAY_BATCHES = 3
FILE_IDENTITY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def read_folder_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly added files from a folder, reading each file once."""
    # By default, Spark skips files with a timestamp more than a week older than the newest file's.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession,
    source: str,
    table: Table,
    target: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as roughly ``num_batches`` micro-batches to backfill a job.

    Each call first appends new rows to replay files under ``target``. A row is new if it comes from
    a new or rewritten source file and its id (the first column) is not yet in a replay file. A
    restarted job thus receives exactly the rows added since its last run, regardless of file layout.
    """
    verify_tables(spark, source, [table])
    replay_path = join_path(target, "_replay", table.name)
    id_column = table.columns[0]
    source_df = read_table(spark, source, table)
    files = source_df.select(*(f"_metadata.{name}" for name in FILE_IDENTITY_COLUMNS))
    files = files.groupBy(FILE_IDENTITY_COLUMNS).count()
    processed_files = AppendTable(
        spark, f"{replay_path}-files", files.schema.toNullable()
    )
    new_files = materialize(
        files.join(processed_files.read(), FILE_IDENTITY_COLUMNS, "left_anti")
    )

    def read_replay_files() -> DataFrame:
        return spark.read.schema(table.schema).parquet(replay_path)

    row_counts = dict(new_files.select("file_path", "count").collect())
    if row_counts or not exists(spark, replay_path):
        new_rows = source_df.filter(F.col("_metadata.file_path").isin(*row_counts))
        if exists(spark, replay_path):
            new_rows = new_rows.join(
                read_replay_files().select(id_column), id_column, "left_anti"
            )
        rows_per_file = math.ceil(sum(row_counts.values()) / num_batches)
        new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            replay_path, "append"
        )
        processed_files.append(new_files)
    return read_folder_stream(
        spark,
        replay_path,
        table,
        math.ceil(len(read_replay_files().inputFiles()) / num_batches),
    )
