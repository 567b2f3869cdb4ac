"""Read and parse rows from SQL dump files.

A dump lists a table's rows below a header line, one tuple per line::

    INSERT INTO providers VALUES
    (7,'Dana','O''Hara, Jr.','Counselor',NULL,'Counseling','2019-04-02'),

All other lines are ignored. Files are split into blocks of lines, so a single large dump can be
read and parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.values import has_expected_column_count, find_invalid_columns
from tallyward.operators.ordered import before_current_row, through_current_row
from tallyward.operators.relational import first_matching_label
from tallyward.schema import RAW_TABLES, Table
from tallyward.session import get_shuffle_partitions
from tallyward.sources.files import join_path
from tallyward.sources.workspace import materialize

# Patterns for an INSERT header, a single SQL literal and a line containing a tuple of literals.
HEADER_PATTERN = r"\AINSERT INTO (.+) VALUES\z"
VALUE_PATTERN = r"NULL|-?[0-9]++(?:\.[0-9]++)?+|'(?:[^']++|'')*+'"
TUPLE_PATTERN = rf"\A\((?:{VALUE_PATTERN})(?:,(?:{VALUE_PATTERN}))*+\)[,;]\z"

# Source location of each tuple. Sorting by these columns gives the load order.
LINEAGE_COLUMNS = ["file_id", "file_name", "line_no"]

BLOCK_LINES = 10_000
BYTE_ORDER_MARK = "\ufeff"


def read_tuples_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's tuple lines as ``LINEAGE_COLUMNS``, ``table_name`` and ``text``.

    ``file_name`` is the file's path. ``file_id`` comes from a parent folder named ``file_id=N``,
    falling back to the first number in the file's name, then to 0.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # Positions are only compared within a block, which a single task reads sequentially.
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )
    id_patterns = (r"/file_id=(-?[0-9]+)/", r"/[^/0-9]*([0-9]+)[^/]*\z")
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    candidate_ids = (
        F.regexp_extract(path, pattern, 1).try_cast("long") for pattern in id_patterns
    )
    # File splits depend on the available executors, so two scans could produce different blocks.
    # Exchange reuse ensures a single scan; materialize the lines if it is disabled.
    if spark.conf.get("spark.sql.exchange.reuse") != "true":
        lines = materialize(lines)
    return _extract_tuples(lines, F.coalesce(*candidate_ids, F.lit(0)), path)


def read_tuples_from_archive(
    dump_files: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Like ``read_tuples_from_folder``, but read a table with one ``sql_text`` row per file."""
    # Keep this non-nullable, or Spark adds a null filter to one branch, preventing exchange reuse.
    block = F.zeroifnull(F.floor(F.col("position") / block_lines))
    lines = dump_files.select(
        F.struct("file_id", "file_name").alias("file"),
        F.posexplode(F.split("sql_text", "\n")).alias("position", "text"),
    ).withColumn("block", block)
    return _extract_tuples(lines, F.col("file.file_id"), F.col("file.file_name"))


def unpack_archive(dump_files: DataFrame, folder: str) -> None:
    """Write each row of an archive table as a text file in the ``archived_dumps`` subfolder."""
    # The text reader strips one leading BOM, so double it to preserve the original first line.
    text = F.col("sql_text")
    bom_escaped = F.when(
        text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), text)
    )
    files = dump_files.filter(text.isNotNull()).select(
        "file_id", bom_escaped.otherwise(text)
    )
    repartitioned = files.repartition(
        get_shuffle_partitions(dump_files.sparkSession), "file_id"
    )
    writer = repartitioned.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("file_id").text(join_path(folder, "archived_dumps"))


def _with_headers(lines: DataFrame) -> DataFrame:
    """Add a ``header`` column with the table name for INSERT header lines and null otherwise."""
    header = F.when(
        F.col("text").startswith("INSERT"), F.regexp_extract("text", HEADER_PATTERN, 1)
    )
    return lines.withColumn("header", F.nullif(header, F.lit("")))


def _extract_tuples(lines: DataFrame, file_id: Column, file_name: Column) -> DataFrame:
    """Extract each tuple with its line number and the table name from the preceding header.

    Each block depends only on the total line count and last header of the preceding blocks.
    """
    lines = _with_headers(lines.repartition("file", "block"))
    preceding_window = before_current_row(Window.partitionBy("file").orderBy("block"))
    last_header = F.max_by("header", F.when(F.isnotnull("header"), F.col("position")))
    block_metadata = (
        lines.groupBy("file", "block")
        .agg(F.count("*").alias("lines"), last_header.alias("header"))
        .select(
            "file",
            "block",
            file_id.alias("file_id"),
            file_name.alias("file_name"),
            F.zeroifnull(F.sum("lines").over(preceding_window)).alias("lines_before"),
            F.last("header", ignorenulls=True)
            .over(preceding_window)
            .alias("header_before"),
        )
    )

    block_window = Window.partitionBy("file", "block").orderBy("position")
    header_in_block = F.last("header", ignorenulls=True).over(
        through_current_row(block_window)
    )
    return (
        lines.withColumns(
            {"line": F.row_number().over(block_window), "header": header_in_block}
        )
        .filter(F.col("text").startswith("("))
        .join(block_metadata, ["file", "block"])
        .select(
            "file_id",
            "file_name",
            (F.col("lines_before") + F.col("line")).alias("line_no"),
            F.coalesce("header", "header_before").alias("table_name"),
            "text",
        )
    )


def parse_tuples(tuples: DataFrame, tables: Sequence[Table] = RAW_TABLES) -> DataFrame:
    """Parse the tuples of the given tables into ``values``, an array of unquoted strings.

    Invalid tuples get an ``outcome`` of 'malformed' or 'bad_value' and keep their raw ``text``.
    Both columns are null for valid tuples.
    """

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            F.substring(token, 2, F.length(token) - 2), F.lit("''"), F.lit("'")
        )
        return F.when(token.startswith("'"), unescaped).when(token != "NULL", token)

    values = F.col("values")
    tokens = F.when(
        F.col("text").rlike(TUPLE_PATTERN),
        F.regexp_extract_all("text", F.lit(VALUE_PATTERN), 0),
    )
    error_conditions = {
        "malformed": ~has_expected_column_count(values),
        "bad_value": F.array_size(find_invalid_columns(values)) > 0,
    }
    return (
        tuples.filter(F.col("table_name").isin([table.name for table in tables]))
        .withColumn("values", F.transform(tokens, unquote))
        .withColumn("outcome", first_matching_label(error_conditions, otherwise=None))
        .withColumn("text", F.when(F.isnotnull("outcome"), F.col("text")))
    )
