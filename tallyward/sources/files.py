"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Parquet v2 delta-encodes IDs, which is much more compact than plain encoding.
PARQUET_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a small folder's direct children, or ``[]`` if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_text(
    spark: SparkSession, path: str, text: str, private: bool = False
) -> None:
    """Write a small text file, such as a completion marker.

    New files are created atomically. If ``private`` is set, only the owner can access the file.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    is_new = not file_system.exists(hadoop_path)
    write_path = hadoop_path.suffix(".draft") if is_new else hadoop_path
    stream = file_system.create(write_path, True)
    try:
        if private:
            owner_only = spark._jvm.org.apache.hadoop.fs.permission.FsPermission("600")
            file_system.setPermission(write_path, owner_only)
        stream.write(text.encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
