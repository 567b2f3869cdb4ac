"""Partition count, rather than partition size, grows with table size without changing results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyward import catalog
from tallyward.changes.mirror import IndexedReplicaTable
from tallyward.operators import sizing
from tallyward.operators.sieve import apply_bloom_filter
from tallyward.reports import revenue
from tallyward.session import settings, get_shuffle_partitions
from tallyward.sources.stored import KeyedTable
from tallyward.sources.tables import write_table
from tallyward.staging.layer import stage
from tests.support import assert_matches_sql, patient, get_query_plan, visit

JOBS = catalog.get_all_jobs()
LOW_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@pytest.fixture
def enlarged(monkeypatch):
    """Simulate large tables by lowering the bytes per task so encounters need 12 partitions."""

    def simulate_large_tables(folder: str) -> str:
        size_bytes = Path(folder, "encounters.parquet").stat().st_size
        monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", size_bytes // 12 + 1)
        return folder

    return simulate_large_tables


def get_id_shuffles(df) -> list[tuple[str, int]]:
    """Return the keys and partition count of each shuffle on an ID column."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*_id#.*), (\d+)\)", get_query_plan(df)
    )
    shuffles = (
        (re.sub(r"#\d+L?", "", keys), int(partitions)) for keys, partitions in matches
    )
    return sorted(shuffle for shuffle in shuffles if "grouping_id" not in shuffle[0])


def assert_sized_shuffles(df, *keys: str) -> None:
    shuffles = get_id_shuffles(df)
    assert [key for key, _ in shuffles] == sorted(keys)
    assert all(
        partitions > get_shuffle_partitions(df.sparkSession)
        for _, partitions in shuffles
    )


def assert_job_matches_sql(spark, folder: str, job_name: str) -> None:
    assert_matches_sql(JOBS[job_name](spark, folder), folder, job_name)


def test_partition_count_uses_stored_table_size_not_join_estimates(
    spark, clinic, enlarged
):
    raw = stage(spark, clinic).raw
    assert sizing.estimate_partitions(raw.encounters) is None
    enlarged(clinic)
    assert (
        sizing.estimate_partitions(raw.encounters.join(raw.patients, "patient_id"))
        == 12
    )
    assert sizing.estimate_partitions(spark.createDataFrame([(1,)], "id long")) is None


def test_cube_avoids_shuffle_by_patient_and_grouping_set(
    spark, clinic, messy_clinic, enlarged
):
    cube = revenue.kpi_cube(stage(spark, enlarged(clinic)))
    assert_sized_shuffles(cube, "patient_id")
    assert_matches_sql(cube, clinic, "kpi_cube")
    assert_job_matches_sql(spark, enlarged(messy_clinic), "kpi_cube")


def test_streaks_shuffle_once_by_patient(spark, clinic, messy_clinic, enlarged, target):
    assert_sized_shuffles(
        JOBS["no_show_streaks"](spark, enlarged(clinic)), "patient_id"
    )
    stage(spark, clinic).store(target)
    streaks = JOBS["no_show_streaks"](spark, clinic, staging=target)
    assert [key for key, _ in get_id_shuffles(streaks)] == ["patient_id"]
    assert_job_matches_sql(spark, enlarged(messy_clinic), "no_show_streaks")


def test_streaks_reuse_join_shuffle_with_more_partitions(
    spark_as_if_large, clinic, enlarged
):
    with settings(spark_as_if_large, {"spark.sql.shuffle.partitions": "20"}):
        streaks = JOBS["no_show_streaks"](spark_as_if_large, enlarged(clinic))
        assert get_id_shuffles(streaks) == [("patient_id", 20)] * 2


def test_staging_reconciliation_scales_shuffle_partitions(
    spark, clinic, messy_clinic, enlarged
):
    outcomes = JOBS["staging_reconciliation"](spark, enlarged(clinic))
    assert_sized_shuffles(outcomes, "patient_id", "encounter_id", "encounter_id")
    assert_job_matches_sql(spark, enlarged(messy_clinic), "staging_reconciliation")
    assert_job_matches_sql(spark, messy_clinic, "duplicate_encounters")


@pytest.mark.parametrize("slots, most_kept", [(1, 5000), (50, 200)])
def test_bloom_filter_keeps_all_matches_with_few_false_positives_unless_saturated(
    spark, slots, most_kept
):
    df = spark.range(5000).select(F.nullifzero("id").alias("key"))
    lookup_keys = {None, *range(50, 5000, 50)}
    keys_df = spark.createDataFrame([(key,) for key in lookup_keys], "key int")
    retained_keys = {
        row.key for row in apply_bloom_filter(df, keys_df, slots).collect()
    }
    assert lookup_keys <= retained_keys and len(retained_keys) <= most_kept


def test_restatement_searches_each_index_once(
    spark, messy_clinic, enlarged, monkeypatch
):
    searched_tables = []

    def spy_on_find(replica, *args, find=IndexedReplicaTable.find):
        searched_tables.append(replica.table.name)
        return find(replica, *args)

    monkeypatch.setattr(IndexedReplicaTable, "find", spy_on_find)
    with settings(spark, LOW_BROADCAST_SETTINGS):
        assert_job_matches_sql(spark, enlarged(messy_clinic), "restate_monthly_revenue")
    assert searched_tables == ["encounters", "billing"]


def test_payment_speed_scales_shuffle_partitions(
    spark_as_if_large, clinic, messy_clinic, enlarged
):
    speeds = JOBS["payer_payment_speed"](spark_as_if_large, enlarged(clinic))
    assert_sized_shuffles(
        speeds, "posting_id", "billing_id", "billing_id", "billing_id"
    )
    assert_job_matches_sql(
        spark_as_if_large, enlarged(messy_clinic), "payer_payment_speed"
    )


def test_deduplication_uses_one_scaled_shuffle(spark, clinic, messy_clinic, enlarged):
    assert_sized_shuffles(JOBS["stg_encounters"](spark, enlarged(clinic)), "patient_id")
    assert_job_matches_sql(spark, enlarged(messy_clinic), "stg_encounters")


def test_hot_patient_key_is_spread_across_partitions(
    spark_as_if_large, make_clinic, enlarged
):
    ids = range(6000)
    source = make_clinic(
        patients=[patient(key) for key in ids],
        encounters=[
            visit(i, i if i % 3 else 0, "2023-01-01", provider_id=i) for i in ids
        ],
    )
    staged = stage(spark_as_if_large, enlarged(source)).encounters
    row_counts = [
        count for _, count in staged.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == len(ids) and max(row_counts) < len(ids) / 10


def test_large_partition_is_written_by_multiple_tasks(spark, clinic, enlarged, target):
    visits = stage(spark, enlarged(clinic)).raw.encounters
    table = KeyedTable(spark, target, visits.schema, ["encounter_id"])
    table.create(visits)
    files = table.read().select(F.input_file_name().alias("file"))
    row_counts = [count for _, count in files.groupBy("file").count().collect()]
    assert sum(row_counts) == visits.count() and max(row_counts) < sum(row_counts) / 8


def test_refresh_handles_batch_too_large_to_broadcast(spark, messy_clinic, enlarged):
    with settings(spark, LOW_BROADCAST_SETTINGS):
        assert_job_matches_sql(
            spark, enlarged(messy_clinic), "refresh_staged_encounters"
        )


def test_staging_avoids_shuffling_full_billing_rows(
    spark, spark_as_if_large, clinic, messy_clinic, enlarged
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert get_id_shuffles(JOBS["stg_billing"](spark, enlarged(clinic))) == []
    assert_job_matches_sql(spark_as_if_large, enlarged(messy_clinic), "stg_billing")


def test_write_table_output_is_smaller_than_default_parquet(spark, clinic, tmp_path):
    bills = stage(spark, clinic).raw.billing
    bills.write.parquet(str(tmp_path / "plain.parquet"))
    write_table(bills, str(tmp_path), "tight")
    default_bytes, optimized_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{name}.parquet/part-*"))
        for name in ("plain", "tight")
    )
    assert 0 < optimized_bytes < 0.6 * default_bytes


def test_reconcile_payments_scales_shuffle_partitions(
    spark, clinic, messy_clinic, enlarged
):
    issues = JOBS["reconcile_payments"](spark, enlarged(clinic))
    assert_sized_shuffles(issues, "posting_id", "billing_id", "billing_id")
    assert_job_matches_sql(spark, enlarged(messy_clinic), "reconcile_payments")
