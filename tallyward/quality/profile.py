"""Column profiling to verify that a load preserved every value."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import fill_missing_labels, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each column.

    Columns of the same type are unpivoted together and share one shuffle. Each column is read once,
    and min and max are computed in the native type before being cast to string.
    """
    column_labels = []
    unpivoted_by_type = defaultdict(list)
    for table_name, df in tables.items():
        structs_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            column_no = F.lit(len(column_labels)).alias("column_no")
            structs_by_type[dtype].append(
                F.struct(column_no, F.col(column).alias("value"))
            )
            column_labels.append((len(column_labels), table_name, column))
        for dtype, structs in structs_by_type.items():
            unpivoted_by_type[dtype].append(df.select(F.inline(F.array(*structs))))

    stats = union_all(
        _compute_column_stats(union_all(dfs)) for dfs in unpivoted_by_type.values()
    )
    return fill_missing_labels(
        stats, ["column_no", "table_name", "column_name"], column_labels
    ).drop("column_no")


def _compute_column_stats(unpivoted: DataFrame) -> DataFrame:
    return (
        unpivoted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        )
    )
