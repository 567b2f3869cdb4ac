"""Join, union and aggregation helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates. Key matching is null-safe, as in ``groupBy``.

    Use this instead of a window when a group may be very large. A window processes a whole group
    in one task, whereas this join is broadcast if ``groups`` is small and has its skewed
    partitions split otherwise. Adaptive query execution (AQE) splits only joins with a new shuffle
    on both sides. Plain equality would reuse the shuffle of the aggregation that produced
    ``groups``; null-safe equality does not.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def grand_total(rows: DataFrame, column: str) -> Column:
    """Return a column's total as a scalar subquery, without moving all rows to one partition."""
    return rows.agg(F.sum(column)).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def row_counts(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return the row count of each named DataFrame, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in dfs.items()
    )


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode to one row per label whose condition is true, dropping rows with no match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def fill_missing_labels(
    counts: DataFrame, label_cols: Sequence[str], expected: Iterable[tuple]
) -> DataFrame:
    """Return one row per expected label combination, filling missing counts with zero."""
    label_structs = F.array(*(F.struct(*map(F.lit, values)) for values in expected))
    expected_df = (
        counts.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(label_structs))
        .toDF(*label_cols)
    )
    join_keys = [column for column in label_cols if column in counts.columns]
    return expected_df.join(counts, join_keys, "left").fillna(0)
