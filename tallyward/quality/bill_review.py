"""Anomaly scoring and stratified sampling to select bills for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.ordered import before_current_row, rank_by_value
from tallyward.operators.relational import first_matching_label, join_groups
from tallyward.operators.skew import join_skewed
from tallyward.sources.raw import RawLayer
from tallyward.sources.workspace import materialize
from tallyward.staging.rules import NO_SHOW, join_encounters

# Visit and bill statuses for which no payment is expected, and the status of a reversed payment.
UNATTENDED_STATUSES = (NO_SHOW, "Cancelled")
UNPAID_STATUSES = ("Denied", "Missed Visit")
REVERSED = "Reversed"

# Charges and paid shares are measured in integer log points, where one point is about 1%.
MIN_SPREAD_POINTS = 5

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Shrinkage prior: a provider's price level gets 50% weight at this bill count and 90% at triple it.
PROVIDER_PRIOR_BILLS = 5

SAMPLE_BUCKET_BITS = 16


def billing_anomaly_scores(raw: RawLayer) -> DataFrame:
    """Score every raw bill against its peer group using robust z-scores.

    Peer groups are defined by billed payer, visit type and payment category (due, not due or
    reversed). ``charge_score`` compares the billed amount, adjusted for the provider's median price
    level. ``payment_score`` compares the share of that amount paid, falling back to the peer median
    charge if the billed amount is null or zero. Both use the same scale and are unbounded.
    ``anomaly_score`` is the larger absolute score; ``anomaly_rank`` 1 is the most anomalous bill.
    """
    peer_keys = ["insurance_type", "visit_type", "payment"]
    bills = materialize(_build_bill_features(raw))
    # Log points have only a few thousand distinct values, bounding the cost of exact percentiles.
    quartiles = [0.25, 0.5, 0.75]
    peer_stats = materialize(
        bills.groupBy(peer_keys).agg(
            F.percentile("charge", quartiles).alias("charges"),
            F.percentile("paid_share", quartiles).alias("paid_shares"),
        )
    )
    with_peer_stats = join_groups(bills, peer_stats, peer_keys)
    charge_quartiles = F.col("charges")
    share_quartiles = F.col("paid_shares")

    markup = F.col("charge") - charge_quartiles[1]
    provider_weight = F.pow(F.count(markup) / PROVIDER_PRIOR_BILLS, 2)
    price_level = F.median(markup) * provider_weight / (1 + provider_weight)
    price_levels = materialize(
        with_peer_stats.filter(F.isnotnull("provider_id"))
        .groupBy("provider_id")
        .agg(price_level.alias("level"))
    )
    with_price_levels = join_skewed(
        with_peer_stats,
        price_levels,
        ["provider_id"],
        "left",
        spread_by="billing_id",
        sample_from=bills,
    )

    max_iqr = F.greatest(
        charge_quartiles[2] - charge_quartiles[0],
        share_quartiles[2] - share_quartiles[0],
    )
    robust_stddev = F.greatest(max_iqr / NORMAL_IQR, F.lit(MIN_SPREAD_POINTS))
    median_charge = F.greatest(F.expm1(F.abs(charge_quartiles[1]) / 100), F.lit(1))
    paid_share = F.coalesce(
        "paid_share", _to_log_points(F.col("amount_paid") / median_charge)
    )
    deviations = {
        "charge_score": markup - F.zeroifnull("level"),
        "payment_score": paid_share - F.zeroifnull(share_quartiles[1]),
    }
    scores = {
        name: F.rint(100 * deviation / robust_stddev) / 100
        for name, deviation in deviations.items()
    }
    scored = (
        with_price_levels.withColumns(scores)
        .withColumn("anomaly_score", F.greatest(*map(F.abs, scores), F.lit(0.0)))
        .drop("payment", "charge", "charges", "paid_share", "paid_shares", "level")
    )
    return rank_by_value(scored, "anomaly_score", "anomaly_rank", "_dense").drop(
        "_dense"
    )


def _build_bill_features(raw: RawLayer) -> DataFrame:
    """Join bills to visits and derive the ``payment`` category, ``charge`` and ``paid_share``."""
    billed = F.col("amount_billed").cast("double")
    status = F.col("payment_status")
    payment_categories = {
        "taken back": status == REVERSED,
        "not due": F.trim("show_status").isin(*UNATTENDED_STATUSES)
        | status.isin(*UNPAID_STATUSES),
    }
    visits = raw.encounters.select(
        "encounter_id", "visit_type", "provider_id", "show_status"
    )
    return join_encounters(raw.billing, visits, "left").select(
        "billing_id",
        "encounter_id",
        "insurance_type",
        "visit_type",
        "provider_id",
        "amount_billed",
        "amount_paid",
        first_matching_label(payment_categories, otherwise="due").alias("payment"),
        _to_log_points(billed).alias("charge"),
        _to_log_points(F.try_divide("amount_paid", billed)).alias("paid_share"),
    )


def _to_log_points(value: Column) -> Column:
    return F.rint(100 * F.signum(value) * F.log1p(F.abs(value))).cast("int")


def billing_review_sample(
    billing: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` bills per payer and payment status, with stratum sampling weights.

    Bills are ordered by a hash of the seed and billing id, so the sample is independent of row
    order. A histogram of the hashes gives each stratum's cutoff, and only bills up to it are sorted.
    """
    stratum_keys = ["insurance_type", "payment_status"]
    sample_hash = F.xxhash64(F.lit(seed), "billing_id")
    bucket = F.shiftright(sample_hash, 64 - SAMPLE_BUCKET_BITS)
    preceding_count = F.sum("count").over(
        before_current_row(Window.partitionBy(stratum_keys).orderBy("band"))
    )
    cutoffs = materialize(
        billing.groupBy(*stratum_keys, bucket.alias("band"))
        .count()
        .withColumn(
            "needed_band", F.when(F.zeroifnull(preceding_count) < size, F.col("band"))
        )
        .groupBy(stratum_keys)
        .agg(
            F.max("needed_band").alias("last_band"),
            F.sum("count").alias("stratum_size"),
        )
    )
    sample_window = Window.partitionBy(stratum_keys).orderBy(sample_hash, "billing_id")
    return (
        join_groups(billing, cutoffs, stratum_keys)
        .filter(bucket <= F.col("last_band"))
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= size)
        .drop("last_band", "draw")
        .withColumn(
            "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(size))
        )
    )
