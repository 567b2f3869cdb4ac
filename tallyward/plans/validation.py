"""Run all data quality audits and write the results for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import fill_missing_labels
from tallyward.quality import audits
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import write_table, write_tables

STORED_AUDITS = (
    audits.missing_provider,
    audits.visits_before_intake,
    audits.duplicate_encounters,
    audits.overpaid_bills,
    audits.orphaned_bills,
    audits.raw_city_values,
    audits.standardized_city_values,
)


def validate(raw: RawLayer, target: str) -> DataFrame:
    """Write the audit results, offending records and issue counts; return the offending records.

    Written audit results are reused where they identify the records, so no audit runs twice.
    """
    audit_results = write_tables(
        {audit.__name__: audit(raw) for audit in STORED_AUDITS}, target
    )
    findings = {
        issue: audit_results[audit.__name__] if audit in STORED_AUDITS else audit(raw)
        for issue, (_, audit) in audits.ISSUES.items()
    }
    violations_df = write_table(
        audits.offending_records(findings), target, "offending_records"
    )
    issue_counts = violations_df.groupBy("issue").agg(
        F.count("*").alias("record_count")
    )
    summary_df = fill_missing_labels(
        issue_counts, ["issue"], [(issue,) for issue in audits.ISSUES]
    )
    write_table(summary_df, target, "data_quality_summary")
    return violations_df
