"""Standard raw-layer audits, one for each defect type that staging cleans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import MONEY
from tallyward.functions.text import build_full_name, standardize
from tallyward.operators.relational import union_all
from tallyward.quality import defects
from tallyward.schema import BILLING, ENCOUNTERS, PATIENTS
from tallyward.sources.raw import RawLayer
from tallyward.staging.rules import join_encounters, join_patients


def missing_provider(raw: RawLayer) -> DataFrame:
    """Return visits that were logged before a provider was assigned."""
    return raw.encounters.filter(defects.is_provider_missing()).select(
        "encounter_id", "patient_id", "visit_date", "visit_type"
    )


def visits_before_intake(raw: RawLayer) -> DataFrame:
    """Return visits dated strictly before the patient's intake, usually a data entry error."""
    intakes = raw.patients.select(
        "patient_id", build_full_name().alias("patient_name"), "intake_date"
    )
    return (
        join_patients(raw.encounters, intakes)
        .filter(defects.is_before_intake())
        .select("patient_name", "encounter_id", "visit_date", "intake_date")
    )


def duplicate_encounters(raw: RawLayer) -> DataFrame:
    """Return (patient, provider, date) keys that were imported more than once."""
    return defects.find_duplicate_visits(raw.encounters).drop("first_id")


def surplus_encounters(raw: RawLayer) -> DataFrame:
    """Return the rows in each ``duplicate_encounters`` group, excluding the lowest encounter id."""
    return (
        defects.with_duplicate_flag(raw.encounters)
        .filter("is_repeat")
        .drop("is_repeat")
    )


def overpaid_bills(raw: RawLayer) -> DataFrame:
    """Return bills paid above the billed amount, with the overpayment amount."""
    overpayment = (F.col("amount_paid") - F.col("amount_billed")).cast(MONEY)
    overpaid = raw.billing.filter(defects.is_overpaid())
    return overpaid.withColumn("overpayment_amount", overpayment).drop("payment_status")


def orphaned_bills(raw: RawLayer) -> DataFrame:
    """Return bills whose ``encounter_id`` is null or has no matching encounter."""
    orphans = join_encounters(
        raw.billing, raw.encounters.select("encounter_id"), "left_anti"
    )
    return orphans.select(BILLING.columns).drop("payment_status")


def untidy_cities(raw: RawLayer) -> DataFrame:
    """Return patients whose city has extra spaces or nonstandard capitalization."""
    return raw.patients.filter(defects.has_unnormalized_city()).select(
        "patient_id", "city"
    )


def raw_city_values(raw: RawLayer) -> DataFrame:
    """Return the distinct city values, without any standardization."""
    return raw.patients.select("city").distinct().orderBy("city")


def standardized_city_values(raw: RawLayer) -> DataFrame:
    """Return the distinct city values after standardization."""
    cities = raw.patients.select(standardize("city").alias("city_standardized"))
    return cities.distinct().orderBy("city_standardized")


# Maps each issue to its source table and the audit that returns the failing records.
ISSUES = {
    "missing_provider": (ENCOUNTERS, missing_provider),
    "visit_before_intake": (ENCOUNTERS, visits_before_intake),
    "duplicate_encounter": (ENCOUNTERS, surplus_encounters),
    "overpaid_bill": (BILLING, overpaid_bills),
    "orphaned_bill": (BILLING, orphaned_bills),
    "city_format": (PATIENTS, untidy_cities),
}


def offending_records(findings: dict[str, DataFrame]) -> DataFrame:
    """Union the per-issue findings into one review list: ``issue, table_name, record_id``."""

    def select_issue_records(issue: str) -> DataFrame:
        table, _ = ISSUES[issue]
        return findings[issue].select(
            F.lit(issue).alias("issue"),
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("record_id"),
        )

    return union_all(map(select_issue_records, findings))


def data_quality_summary(raw: RawLayer) -> DataFrame:
    """Count the failing records per issue. A record may count toward multiple issues."""

    def count_issue_records(issue: str) -> DataFrame:
        _, audit = ISSUES[issue]
        count = F.count("*")
        if audit is surplus_encounters:
            # Group sizes are enough to count duplicates, so skip flagging individual rows.
            audit = duplicate_encounters
            count = F.zeroifnull(F.sum(F.col("occurrence_count") - 1))
        return audit(raw).agg(F.lit(issue).alias("issue"), count.alias("record_count"))

    return union_all(map(count_issue_records, ISSUES))
