"""Shared storage for intermediate results and for outputs with no explicit target."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import settings
from tallyward.sources.files import join_path, resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: executors on other machines could
    not see it.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(shared_folder(spark), "tallyward", f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed only once.

    The copy survives executor loss, truncates the lineage of iterative jobs and gives the planner
    accurate size statistics. It is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, "intermediate")
    rows.write.parquet(path, partitionBy=partition_by)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the block exits. Write any derived results inside the block."""
    spark = rows.sparkSession
    path = new_workspace_path(spark, "scratch")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action in the block, without waiting for garbage collection.

    Use for steps that write their results, so only one step's shuffle files are on disk at a time.
    """
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint in the shared folder.

    Cheaper than ``materialize`` for data that is read back in full, but gives no size statistics.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()
