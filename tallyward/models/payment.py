"""Predict the expected payment for a bill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import join_groups
from tallyward.sources.tables import write_table
from tallyward.staging.layer import StagingLayer

# Rollup hierarchy. Each bill uses the most specific peer group with at least MIN_PEERS bills.
PEER_LEVELS = ["show_status", "insurance_type", "visit_type"]
MIN_PEERS = 10

SHARE_STEPS = 1000


def fit(bills: DataFrame) -> DataFrame:
    """Compute the median paid-to-billed ratio for each peer group at each rollup depth.

    The median minimises absolute error and is robust to denials and reversals. Ratios are first
    clipped to [-1, 1] and bucketed, which bounds the memory needed for an exact median.
    """
    paid_ratio = F.try_divide(F.col("amount_paid").cast("double"), "amount_billed")
    bucket = F.rint(
        SHARE_STEPS
        * F.when(F.abs(paid_ratio) > 1, F.signum(paid_ratio)).otherwise(paid_ratio)
    )
    depth = len(PEER_LEVELS) - F.bit_count(F.grouping_id())
    return (
        bills.groupBy(*PEER_LEVELS, bucket.alias("step"))
        .agg(F.count("*").alias("count"), F.sum("amount_paid").alias("paid"))
        .rollup(PEER_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("count").alias("bills"),
            (F.sum("paid").cast("double") / F.sum("count")).alias("mean_paid"),
            (F.percentile("step", 0.5, F.col("count")) / SHARE_STEPS).alias(
                "paid_share"
            ),
        )
        .filter((F.col("bills") >= MIN_PEERS) | (F.col("depth") == 0))
    )


def score(model: DataFrame, bills: DataFrame) -> DataFrame:
    """Add ``expected_paid``: the billed amount times the most specific peer group's paid ratio."""
    scored = bills
    paid_ratios = [_get_global_statistic(model, "paid_share"), F.lit(1.0)]
    for depth in range(1, len(PEER_LEVELS) + 1):
        join_keys = PEER_LEVELS[:depth]
        ratio_col = f"share_{depth}"
        peer_groups = model.filter(F.col("depth") == depth).select(
            *join_keys, F.col("paid_share").alias(ratio_col)
        )
        scored = join_groups(scored, peer_groups, join_keys, "left")
        paid_ratios.insert(0, F.col(ratio_col))
    expected_paid = F.col("amount_billed") * F.coalesce(*paid_ratios)
    return scored.select(*bills.columns, expected_paid.alias("expected_paid"))


def train_and_test(staging: StagingLayer, cutoff: date, target: str) -> DataFrame:
    """Train on bills for attended visits before ``cutoff`` and score those on or after it.

    Writes ``model``, ``predictions`` and ``quality`` under ``target``. ``quality`` compares the
    model's mean absolute error with a baseline that always predicts the mean payment.
    """
    bills = staging.billed_visits.filter(~F.col("no_show"))
    model = write_table(
        fit(bills.filter(F.col("visit_date") < cutoff)), target, "model"
    )
    scored = score(model, bills.filter(F.col("visit_date") >= cutoff))
    predictions = write_table(
        scored.select("billing_id", "amount_paid", "expected_paid"),
        target,
        "predictions",
    )
    errors = predictions.select(
        F.abs(F.col("amount_paid") - F.col("expected_paid")).alias("model"),
        F.abs(F.col("amount_paid") - _get_global_statistic(model, "mean_paid")).alias(
            "baseline"
        ),
    )
    metrics = errors.agg(
        F.count("*").alias("cases"),
        F.avg("model").alias("mean_absolute_error"),
        F.avg("baseline").alias("baseline_mean_absolute_error"),
    )
    write_table(metrics, target, "quality")
    return predictions


def _get_global_statistic(model: DataFrame, stat_col: str) -> Column:
    return model.filter(F.col("depth") == 0).select(stat_col).scalar()
