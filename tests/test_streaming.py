"""Tests that streaming jobs match the batch results despite out-of-order data and crashes."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyward.schema import BILLING, BILLING_CHANGES, ENCOUNTERS
from tallyward.session import settings, get_shuffle_partitions
from tallyward.sources import stored
from tallyward.sources.raw import RawLayer
from tallyward.streaming import queries
from tallyward.streaming.billing import BillingAlerts, BillingMirror
from tallyward.streaming.feeds import read_folder_stream, replay_as_stream
from tallyward.streaming.totals import MonthlyRevenue, PatientRisk
from tallyward.streaming.visits import STATE_PARTITIONS, VisitMonitor, VisitStaging
from tests.support import (
    assert_matches_sql,
    bill,
    patient,
    collect_rows,
    visit,
    write_parquet_file,
)

# Job name -> (job class, static tables, streaming tables).
JOBS = {
    "stream_stage_encounters": (VisitStaging, ["patients"], [ENCOUNTERS]),
    "stream_visit_monitor": (VisitMonitor, [], [ENCOUNTERS]),
    "stream_patient_risk": (PatientRisk, ["patients"], [ENCOUNTERS]),
    "stream_monthly_revenue": (MonthlyRevenue, ["patients"], [ENCOUNTERS, BILLING]),
    "stream_billing_alerts": (BillingAlerts, ["encounters"], [BILLING]),
    "stream_billing_upsert": (BillingMirror, ["billing"], [BILLING_CHANGES]),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_after_each_commit(
    spark, name, messy_clinic, tmp_path, target, monkeypatch
):
    job_class, static_tables, stream_tables = JOBS[name]
    raw = RawLayer.read(spark, messy_clinic)

    def write_batch(batch_index: int) -> None:
        for table in stream_tables:
            records = pq.read_table(f"{messy_clinic}/{table.name}.parquet").to_pylist()
            random.Random(0).shuffle(records)
            write_parquet_file(
                tmp_path / table.name / f"{batch_index}.parquet",
                table,
                records[batch_index::3],
            )

    def run_job():
        job = job_class(
            spark, target, *(getattr(raw, table) for table in static_tables)
        )
        job.catch_up(
            *(
                read_folder_stream(spark, f"{tmp_path}/{t.name}", t)
                for t in stream_tables
            )
        )
        return job

    def commit_and_crash(*args, commit=stored.write_text) -> None:
        commit(*args)
        raise RuntimeError("power cut")

    write_batch(0)
    run_job()
    write_batch(1)
    with monkeypatch.context() as patch:
        patch.setattr(stored, "write_text", commit_and_crash)
        for crash_count in count():
            try:
                run_job()
                break
            except StreamingQueryException as error:
                assert "power cut" in str(error) and crash_count < 3
    assert crash_count > 0
    write_batch(2)
    job = run_job()

    assert_matches_sql(job.read(), messy_clinic, name)
    if job_class is BillingAlerts:
        assert_matches_sql(job.staged_bills(), messy_clinic, "stg_billing")


def test_running_job_updates_revenue_after_each_batch(
    spark, make_clinic, tmp_path, target
):
    patients_df = RawLayer.read(spark, make_clinic(patients=[patient(1)])).patients
    job = MonthlyRevenue(spark, target, patients_df)
    input_dirs = {table: tmp_path / table.name for table in (ENCOUNTERS, BILLING)}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    streams = [
        read_folder_stream(spark, str(path), table)
        for table, path in input_dirs.items()
    ]
    query = job.start(*streams, every="100 milliseconds")
    file_ids = count()

    def ingest_and_get_revenue(table, record) -> list[tuple]:
        write_parquet_file(tmp_path / "outgoing", table, [record])
        (tmp_path / "outgoing").rename(input_dirs[table] / f"{next(file_ids)}.parquet")
        query.processAllAvailable()
        return collect_rows(job.read(), "total_revenue")

    try:
        assert ingest_and_get_revenue(BILLING, bill(1, 9, 100)) == []
        assert ingest_and_get_revenue(ENCOUNTERS, visit(9, 1, "2021-01-05")) == [
            ("100.00",)
        ]
        assert ingest_and_get_revenue(ENCOUNTERS, visit(4, 1, "2021-01-05")) == []
        assert ingest_and_get_revenue(BILLING, bill(2, 4, 30)) == [("30.00",)]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_batches(spark, small_clinic, tmp_path, target, files):
    encounters_df = RawLayer.read(spark, small_clinic).encounters
    encounters_df.repartition(files).write.parquet(f"{tmp_path}/encounters.parquet")
    query = VisitMonitor(spark, target).start(
        replay_as_stream(spark, str(tmp_path), ENCOUNTERS, target)
    )
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == encounters_df.count()


@pytest.mark.parametrize("name", JOBS)
def test_restart_ingests_file_added_to_single_file_table(
    spark, name, messy_clinic, tmp_path, target
):
    _, static_tables, stream_tables = JOBS[name]
    for table in static_tables:
        (tmp_path / f"{table}.parquet").symlink_to(
            Path(messy_clinic, f"{table}.parquet")
        )
    for part in range(2):
        for table in stream_tables:
            records = pq.read_table(f"{messy_clinic}/{table.name}.parquet").to_pylist()
            write_parquet_file(
                tmp_path / f"{table.name}.parquet/{part}.parquet",
                table,
                records[part::2],
            )
        result_df = getattr(queries, name)(spark, str(tmp_path), target)
    assert_matches_sql(result_df, messy_clinic, name)


def test_restart_ingests_only_new_rows_from_rewritten_and_moved_files(
    spark, messy_clinic, tmp_path, target
):
    records = pq.read_table(f"{messy_clinic}/encounters.parquet").to_pylist()
    for path, row_count in (("a", 300), ("a", 600), ("b", len(records))):
        write_parquet_file(
            tmp_path / path / "encounters.parquet", ENCOUNTERS, records[:row_count]
        )
        periods_df = queries.stream_visit_monitor(spark, str(tmp_path / path), target)
    assert_matches_sql(periods_df, messy_clinic, "stream_visit_monitor")


def test_replay_into_same_target_is_idempotent(spark, small_clinic, target):
    for _ in range(2):
        periods_df = queries.stream_visit_monitor(spark, small_clinic, target)
    assert_matches_sql(periods_df, small_clinic, "stream_visit_monitor")


def test_monitor_limits_state_partitions_without_changing_session_config(
    spark, small_clinic, target
):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        query = VisitMonitor(spark, target).start(
            replay_as_stream(spark, small_clinic, ENCOUNTERS, target)
        )
        assert get_shuffle_partitions(spark) == 2000
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == STATE_PARTITIONS
