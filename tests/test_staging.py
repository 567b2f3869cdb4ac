import hmac
from collections import Counter
from pathlib import Path

import pytest

from tallyward.reports.revenue import yearly_performance
from tallyward.session import settings
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import SourceError
from tallyward.staging import queries, secret
from tallyward.staging.deidentify import Tokenizer, publish_deidentified
from tallyward.staging.layer import StoredStagingLayer, stage
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    bill,
    sort_rows,
    patient,
    get_query_plan,
    collect_rows,
    run_reference_sql,
    visit,
)

# Dummy secret for tests only.
SECRET = "not a real secret"


def token(column: str, value: int, key: str = SECRET) -> str:
    return hmac.new(key.encode(), f"{column}:{value}".encode(), "sha256").hexdigest()


def test_staging_deduplicates_valid_visits_keeping_lowest_id(spark, make_clinic):
    source = make_clinic(
        patients=[patient(1, intake_date="2023-01-10"), patient(2, intake_date=None)],
        encounters=[
            visit(9, 1, "2023-01-10", visit_type="Review"),
            visit(4, 1, "2023-01-10", visit_type=None),
            visit(5, 1, "2023-01-10", provider_id=404, visit_type="Unlisted provider"),
            visit(1, 1, "2023-01-09"),
            visit(2, 1, None),
            visit(3, 1, "2023-02-01", provider_id=None),
            visit(6, 2, "2023-02-01"),
            visit(7, 404, "2023-02-01"),
            visit(8, None, "2023-02-01"),
        ],
    )
    staging = stage(spark, source)
    for staged_df in (staging.encounters, staging.visits):
        actual = sort_rows(collect_rows(staged_df, "encounter_id", "visit_type"))
        assert actual == [(4, None), (5, "Unlisted provider")]


def test_bill_for_rejected_visit_is_staged_but_not_reported(spark, make_clinic):
    source = make_clinic(
        patients=[patient(1)],
        encounters=[
            visit(1, 1, "2023-01-01"),
            visit(2, 1, "2023-01-02", provider_id=None),
        ],
        billing=[
            bill(1, 1, "1000.00"),
            bill(2, 1, "1000.01"),
            bill(3, 1, None),
            bill(4, 2, 50),
            bill(5, None, 50),
            bill(6, 404, 50),
        ],
    )
    staging = stage(spark, source)
    assert sort_rows(collect_rows(staging.billing, "billing_id")) == [(1,), (4,)]
    assert collect_rows(staging.billed_visits, "billing_id") == [(1,)]


def test_rebuild_overwrites_existing_tables_and_partial_writes(
    spark, clinic, messy_clinic, target
):
    queries.materialize_staging(spark, clinic, target)
    # Simulate a partially written file left by an interrupted run.
    Path(target, "stg_billing.parquet", "part-99999.parquet").write_text("cut off")
    queries.materialize_staging(spark, messy_clinic, target)

    stored = StoredStagingLayer.from_folder(
        spark, target, RawLayer.read(spark, messy_clinic)
    )
    for name, df in stored.tables().items():
        assert_matches_sql(df, messy_clinic, name)
    stored.verify()
    with pytest.raises(SourceError, match="do not belong"):
        StoredStagingLayer.from_folder(
            spark, target, RawLayer.read(spark, clinic)
        ).verify()


def test_database_staging_tables_join_without_shuffle(spark, small_clinic):
    for _ in range(2):
        row_counts_df = queries.materialize_staging(
            spark, small_clinic, database="clinic"
        )
    assert_matches_sql(row_counts_df, small_clinic, "staging_row_counts")

    stored = StoredStagingLayer.from_database(
        spark, "clinic", RawLayer.read(spark, small_clinic)
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert "Exchange" not in get_query_plan(stored.billed_visits)
        assert_matches_sql(
            yearly_performance(stored), small_clinic, "yearly_performance"
        )


@pytest.mark.parametrize("key", [SECRET, SECRET * 10])
def test_tokens_are_hmacs_and_query_plan_does_not_leak_key(spark, key):
    tokens_df = spark.range(-1, 2).select("id", Tokenizer(spark, key).token("id"))
    assert tokens_df.collect() == [
        (value, token("id", value, key)) for value in (-1, 0, 1)
    ]
    assert SECRET not in get_query_plan(tokens_df) and "0x" not in get_query_plan(
        tokens_df
    )


def test_deidentified_output_contains_only_tokens_years_and_categories(
    spark, messy_clinic, target
):
    published_df = publish_deidentified(stage(spark, messy_clinic), target, SECRET)

    visits = run_reference_sql(
        messy_clinic,
        """SELECT patient_id, provider_id, year, visit_type, department, duration_minutes,
        show_status FROM {visits}""",
        visits="staged_visits",
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/deidentified_visits.parquet").collect(),
        [
            (token("patient_id", patient_id), token("provider_id", provider_id), *rest)
            for patient_id, provider_id, *rest in visits
        ],
    )
    patients = run_reference_sql(
        messy_clinic,
        """SELECT patient_id, if(year(date_of_birth) > 1934, year(date_of_birth), NULL),
        year(date_of_birth) <= 1934, gender, insurance_type, referral_source, year(intake_date),
        year(discharge_date), discharge_reason FROM patients""",
    )
    visit_counts = Counter(patient_id for patient_id, *_ in visits)
    expected = [
        (token("patient_id", key), *rest, visit_counts[key]) for key, *rest in patients
    ]
    assert_same_rows(published_df.collect(), expected)


def test_default_secret_is_generated_and_saved_with_owner_only_access(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delenv(secret.SECRET_ENV_VAR, raising=False)
    monkeypatch.setattr(secret, "shared_folder", lambda _: str(tmp_path))
    assert secret.resolve_site_secret(spark) == secret.resolve_site_secret(spark)
    (key_file,) = tmp_path.rglob("*.key")
    assert key_file.stat().st_mode & 0o077 == 0

    monkeypatch.setenv(secret.SECRET_ENV_VAR, SECRET)
    assert secret.resolve_site_secret(spark) == SECRET


def test_explicit_key_file_takes_precedence_and_must_exist(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv(secret.SECRET_ENV_VAR, "another made-up secret")
    with pytest.raises(ValueError, match="missing or empty"):
        secret.resolve_site_secret(spark, f"{tmp_path}/site.key")
    (tmp_path / "site.key").write_text(f"{SECRET}\n")
    assert secret.resolve_site_secret(spark, f"{tmp_path}/site.key") == SECRET
