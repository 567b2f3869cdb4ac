"""Tests for source validation, and for reports and the mart built on materialized staging."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward import catalog
from tallyward.defaults import AS_OF, REPORT_YEAR
from tallyward.plans import mart
from tallyward.plans.reporting import get_standard_reports
from tallyward.sources.tables import SourceError, run_concurrently
from tallyward.staging.deliveries import stage_deliveries
from tallyward.staging.layer import stage
from tests.support import (
    assert_matches_sql,
    bill,
    patient,
    get_query_plan,
    provider,
    collect_rows,
    visit,
)

JOBS = catalog.get_all_jobs()


@pytest.fixture
def new_source(make_clinic):
    """Return a factory that writes a minimal dataset, dropping the given columns per table."""

    def write_source(**columns_to_drop: list[str]) -> str:
        folder = make_clinic(
            patients=[patient(1)],
            providers=[provider(1), provider(2)],
            encounters=[
                visit(1, 1, "2022-12-30"),
                visit(2, 1, "2023-01-01", provider_id=9),
            ],
            billing=[bill(1, 1, 10), bill(2, 1, 20), bill(3, 1, 2000)],
            diagnoses=[
                {"patient_id": 1, "icd_code": code} for code in ("F1", "F1", "F2", None)
            ],
        )
        for table, columns in columns_to_drop.items():
            path = f"{folder}/{table}.parquet"
            pq.write_table(pq.read_table(path).drop_columns(columns), path)
        return folder

    return write_source


def read_folder_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "name",
    ["materialize_staging", "run_business_reports", "run_data_validation", "kpi_cube"],
)
def test_missing_column_preserves_existing_output(spark, new_source, target, name):
    JOBS[name](spark, new_source(), target)
    before = read_folder_contents(target)
    invalid_source = new_source(encounters=["provider_id"], billing=["amount_paid"])
    with pytest.raises(
        SourceError, match="encounters lacks .*provider_id.*billing .*amount_paid"
    ):
        JOBS[name](spark, invalid_source, target)
    assert before and read_folder_contents(target) == before


def test_detects_columns_missing_from_single_file(spark, new_source, tmp_path, target):
    missing_cols = ["provider_id", "visit_date", "duration_minutes", "show_status"]
    sources = [new_source(), new_source(encounters=missing_cols), new_source()]
    for table in ("patients.parquet", "encounters.parquet", "billing.parquet"):
        (tmp_path / table).mkdir()
        for i, source in enumerate(sources):
            (tmp_path / table / f"{i}.parquet").symlink_to(Path(source, table))
    with pytest.raises(
        SourceError, match=f"encounters lacks the columns {', '.join(missing_cols)}.$"
    ):
        JOBS["materialize_staging"](spark, str(tmp_path), target)


def test_invalid_delivery_is_rejected_entirely(
    spark, new_source, tmp_path, empty_clinic, target
):
    invalid_source = new_source(encounters=["show_status", "provider_id"])
    deliveries = [str(tmp_path / "nothing"), new_source(), invalid_source, empty_clinic]
    log_df = stage_deliveries(spark, deliveries, target)
    log_rows = collect_rows(
        log_df.filter("table_name = 'encounters'").drop("table_name")
    )
    assert log_rows[0][1].startswith("encounter_id,patient_id,") and log_rows[0][
        2:
    ] == (False, 0)
    assert log_rows[1:] == [
        (2, None, True, 2),
        (3, "provider_id,show_status", False, 2),
        (4, None, True, 0),
    ]


def test_standard_reports_run_from_materialized_staging(
    spark, messy_clinic, tmp_path, target
):
    JOBS["materialize_staging"](spark, messy_clinic, target)
    before = read_folder_contents(target)
    for name in ("providers.parquet", "diagnoses.parquet"):
        (tmp_path / name).symlink_to(Path(messy_clinic, name))

    def check_report(name: str) -> None:
        report_df = JOBS["report_from_staging"](spark, str(tmp_path), target, name)
        assert_matches_sql(report_df, messy_clinic, name)

    run_concurrently(spark, check_report, get_standard_reports(REPORT_YEAR, AS_OF))
    revenue_df = JOBS["monthly_running_revenue"](spark, str(tmp_path), staging=target)
    assert re.search(
        r"PartitionFilters: .*\(visit_year#\d+ = 2023\)", get_query_plan(revenue_df)
    )
    assert read_folder_contents(target) == before


def test_raises_on_unknown_report_or_incomplete_staging(spark, new_source, target):
    source = new_source()
    run_report = JOBS["report_from_staging"]
    with pytest.raises(ValueError, match="Unknown report 'profit'"):
        run_report(spark, source, target, "profit")
    with pytest.raises(SourceError, match="stg_patients .* missing"):
        run_report(spark, source, target)

    JOBS["materialize_staging"](spark, source, target)
    for part_file in Path(target, "stg_billing.parquet").glob("*.parquet"):
        pq.write_table(pq.read_table(part_file).drop_columns("amount_paid"), part_file)
        part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(SourceError, match="stg_billing lacks the columns amount_paid"):
        run_report(spark, source, target)
    next(Path(target, "stg_encounters.parquet").rglob("*.parquet")).unlink()
    with pytest.raises(SourceError, match="stg_encounters .* half written"):
        run_report(spark, source, target)


def test_mart_has_one_fact_row_per_visit_and_complete_dimensions(
    spark, new_source, small_clinic, target
):
    mart.publish_mart(stage(spark, small_clinic), target)
    tables = mart.publish_mart(stage(spark, new_source()), target)

    facts = collect_rows(
        tables["fact_visits"], "encounter_id", "bill_count", "total_revenue"
    )
    assert sorted(facts) == [(1, 2, "30.00"), (2, 0, "0.00")]
    providers = collect_rows(
        tables["dim_providers"], "provider_id", "role", "provider_listed"
    )
    assert sorted(providers) == [
        (1, "Counselor", True),
        (2, "Counselor", True),
        (9, None, False),
    ]
    assert sorted(collect_rows(tables["patient_diagnoses"])) == [(1, "F1"), (1, "F2")]
    assert sorted(collect_rows(tables["dim_calendar"])) == [
        ("2022-12-30", 2022, 4, 12),
        ("2022-12-31", 2022, 4, 12),
        ("2023-01-01", 2023, 1, 1),
    ]

    patients_df = tables["dim_patients"]
    calendar_df = tables["dim_calendar"]
    invalid_dims = {
        "dim_patients": patients_df.union(patients_df),
        "dim_calendar": calendar_df.filter("year = 2022"),
    }
    with pytest.raises(SourceError, match="one row of dim_calendar, dim_patients$"):
        mart.verify_mart(tables | invalid_dims)
