"""Receivables aging, payer payment speed and payment reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import to_money, money_sum, share
from tallyward.operators.relational import first_matching_label
from tallyward.operators.sizing import join_repartitioned, estimate_partitions
from tallyward.operators.skew import apply_per_key

# Maps each aging bucket to its inclusive upper bound in days.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET, UNSENT = "over 120", "unsent"

PAYMENT_DEADLINES = (30, 60, 90)


def _aggregate_postings(postings: DataFrame, num_partitions: int | None) -> DataFrame:
    """Deduplicate postings and aggregate them by ``billing_id``, including the null key.

    Aggregating before the join to bills prevents skew from bills with many postings.
    """
    first_payment_date = F.min(
        F.when(F.col("amount_received") > 0, F.col("posted_date"))
    )

    def deduplicate_postings(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["posting_id"])

    def sum_postings(df: DataFrame) -> DataFrame:
        return df.groupBy("billing_id").agg(
            F.count("*").alias("posting_count"),
            money_sum("amount_received").alias("total_received"),
            money_sum("amount_written_off").alias("total_written_off"),
            first_payment_date.alias("first_paid"),
        )

    unique_postings = apply_per_key(postings, ["posting_id"], deduplicate_postings)
    return apply_per_key(
        unique_postings,
        ["billing_id"],
        sum_postings,
        sample_from=postings,
        partitions=num_partitions,
    )


def _bills_as_of(
    billing: DataFrame, submissions: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Left join bills to their posting and submission aggregates up to and including ``as_of``."""

    def aggregate_submissions(df: DataFrame) -> DataFrame:
        first_submission_date = F.min("submitted_date").alias("first_sent")
        return df.groupBy("billing_id").agg(
            first_submission_date, F.count("*").alias("sendings")
        )

    num_partitions = estimate_partitions(billing, submissions, postings)
    submissions_to_date = submissions.filter(F.col("submitted_date") <= as_of)
    submission_stats = apply_per_key(
        submissions_to_date,
        ["billing_id"],
        aggregate_submissions,
        partitions=num_partitions,
    )
    posting_totals = _aggregate_postings(
        postings.filter(F.col("posted_date") <= as_of), num_partitions
    )
    bills_with_totals = join_repartitioned(
        billing, posting_totals, ["billing_id"], "left", num_partitions
    )
    return join_repartitioned(
        bills_with_totals, submission_stats, ["billing_id"], "left", num_partitions
    )


def receivables_aging(
    billing: DataFrame, submissions: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate open and credit balances by payer, bucketed by days since first submission.

    The balance is the billed amount minus payments and write-offs. Resubmitting a bill does not
    reset its age. Bills with a null billed amount are excluded, as are submissions and postings
    that are undated or dated after ``as_of``.
    """
    age_days = F.datediff(F.lit(as_of), "first_sent")
    balance = F.col("balance")
    bucket_conditions = {UNSENT: age_days.isNull()} | {
        name: age_days <= max_days for name, max_days in AGE_BUCKETS.items()
    }

    def build_balance_aggs(prefix: str, condition: Column) -> list[Column]:
        amount = money_sum(F.when(condition, balance))
        return [
            F.count_if(condition).alias(f"{prefix}_bills"),
            amount.alias(f"{prefix}_amount"),
        ]

    settled_amount = to_money("total_received") + to_money("total_written_off")
    return (
        _bills_as_of(
            billing.dropna(subset="amount_billed"), submissions, postings, as_of
        )
        .withColumn("balance", F.col("amount_billed") - settled_amount)
        .filter(balance != 0)
        .groupBy(
            "insurance_type",
            first_matching_label(bucket_conditions, OLDEST_BUCKET).alias("age_bucket"),
        )
        .agg(
            *build_balance_aggs("open", balance > 0),
            *build_balance_aggs("credit", balance < 0),
        )
    )


def reconcile_payments(billing: DataFrame, postings: DataFrame) -> DataFrame:
    """Return bills whose recorded payment differs from their postings, plus unknown billing IDs.

    A null payment is treated as zero. Postings with a null ``billing_id`` are grouped as one
    unknown bill. The differences sum to the total received minus the total recorded as paid.
    """
    issue_conditions = {
        "unknown_bill": F.isnull("is_billed"),
        "not_posted": F.isnull("posting_count"),
    }
    difference = to_money(to_money("total_received") - to_money("amount_paid"))
    bills = billing.withColumn("is_billed", F.lit(True))
    num_partitions = estimate_partitions(billing, postings)
    return (
        join_repartitioned(
            bills,
            _aggregate_postings(postings, num_partitions),
            ["billing_id"],
            "full",
            num_partitions,
        )
        .filter(F.isnull("is_billed") | (difference != 0))
        .select(
            "billing_id",
            first_matching_label(issue_conditions, otherwise="amount_differs").alias(
                "issue"
            ),
            "insurance_type",
            "amount_paid",
            F.zeroifnull("posting_count").alias("posting_count"),
            to_money("total_received").alias("total_received"),
            difference.alias("difference"),
        )
    )


def payer_payment_speed(
    billing: DataFrame, submissions: DataFrame, postings: DataFrame, as_of: date
) -> DataFrame:
    """Return the percentage of bills paid within 30, 60 and 90 days, by payer and quarter.

    A bill belongs to the quarter of its first submission and counts as paid on its first payment.
    It is included in a rate only once that deadline has passed, to avoid understating recent
    quarters. Bills for missed visits are excluded because no payment is due.
    """
    age_days = F.datediff(F.lit(as_of), "first_sent")
    days_to_payment = F.datediff("first_paid", "first_sent")

    def compute_pct_paid_within(days: int) -> Column:
        on_time_count = F.count_if((age_days >= days) & (days_to_payment <= days))
        return share(on_time_count, F.count_if(age_days >= days)).alias(
            f"pct_paid_in_{days}"
        )

    payable_bills = billing.filter(~F.col("payment_status").eqNullSafe("Missed Visit"))
    return (
        _bills_as_of(payable_bills, submissions, postings, as_of)
        .filter(F.isnotnull("first_sent"))
        .groupBy(
            "insurance_type", F.trunc("first_sent", "quarter").alias("quarter_start")
        )
        .agg(
            F.count("*").alias("sent_bills"),
            F.count_if(F.col("sendings") > 1).alias("resent_bills"),
            *map(compute_pct_paid_within, PAYMENT_DEADLINES),
        )
        .orderBy("insurance_type", "quarter_start")
    )
