"""Jobs that read raw bills, submissions and payment postings from a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.accounts import receivables
from tallyward.defaults import SNAPSHOT_END
from tallyward.schema import BILL_SUBMISSIONS, BILLING, PAYMENT_POSTINGS, Table
from tallyward.sources.tables import read_table


def receivables_aging(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_END
) -> DataFrame:
    """Report outstanding balances by payer and aging bucket."""
    input_dfs = _read(spark, source, BILLING, BILL_SUBMISSIONS, PAYMENT_POSTINGS)
    return receivables.receivables_aging(*input_dfs, as_of)


def reconcile_payments(spark: SparkSession, source: str) -> DataFrame:
    """Report discrepancies between the payments recorded on bills and the payment postings."""
    return receivables.reconcile_payments(
        *_read(spark, source, BILLING, PAYMENT_POSTINGS)
    )


def payer_payment_speed(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_END
) -> DataFrame:
    """Report the percentage of bills paid within 30, 60 and 90 days, by payer and quarter."""
    input_dfs = _read(spark, source, BILLING, BILL_SUBMISSIONS, PAYMENT_POSTINGS)
    return receivables.payer_payment_speed(*input_dfs, as_of)


def _read(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]
