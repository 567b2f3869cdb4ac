"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from tallyward import catalog
from tallyward.operators import graph, skew
from tallyward.quality.queries import billing_review_sample
from tallyward.reports import providers, queries, revenue, utilization
from tallyward.sources.raw import RawLayer
from tallyward.staging.layer import StagingLayer, stage
from tallyward.staging.queries import stg_encounters
from tests.support import bill, patient, get_query_plan, visit

# These jobs eagerly materialize intermediate results, so their final plan omits most of the work.
MATERIALIZING_JOBS = {
    "billing_anomaly_scores",
    "city_name_repair",
    "patient_identity_clusters",
    "provider_care_teams",
    "provider_handoff_rank",
}
SINGLE_PLAN_JOBS = {
    name: job
    for name, job in catalog.get_all_jobs().items()
    if "target" not in inspect.signature(job).parameters
    and name not in MATERIALIZING_JOBS
}


def get_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark_as_if_large, clinic, name
):
    plan = get_query_plan(SINGLE_PLAN_JOBS[name](spark_as_if_large, clinic))
    assert not re.search("Cartesian|Broadcast|EvalPython|InPandas", plan)


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, clinic):
    plan = get_query_plan(queries.monthly_running_revenue(spark, clinic, year=2022))
    assert "GreaterThanOrEqual(visit_date,2022-01-01)" in plan
    assert "LessThanOrEqual(visit_date,2022-12-31)" in plan
    assert sorted(get_scanned_columns(plan), key=len) == [
        {"patient_id", "intake_date"},
        {"encounter_id", "amount_billed", "amount_paid"},
        {"encounter_id", "patient_id", "provider_id", "visit_date"},
    ]


@pytest.mark.parametrize("job", [stg_encounters, queries.no_show_streaks])
def test_per_patient_operations_reuse_join_partitioning(spark_as_if_large, clinic, job):
    assert get_shuffle_keys(get_query_plan(job(spark_as_if_large, clinic))) == [
        "patient_id",
        "patient_id",
    ]


@pytest.mark.parametrize("job", [stg_encounters, billing_review_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, clinic, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, clinic))
    )


@pytest.mark.parametrize(
    "report",
    [
        revenue.city_payer_mix_effect,
        utilization.high_utilizers,
        utilization.patients_above_payer_average,
        providers.provider_case_mix,
        providers.provider_ranking,
        providers.provider_watchlist,
    ],
)
def test_comparing_rows_to_aggregates_scans_encounters_once(
    spark, small_clinic, report
):
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    tables = RawLayer.read(spark, small_clinic).tables()
    encounters_df = tables.pop("encounters").filter("year(visit_date) = 2023").dropna()
    instrumented_df = encounters_df.filter(count_rows_udf("encounter_id"))

    report(StagingLayer(RawLayer.of(encounters=instrumented_df, **tables))).collect()
    assert rows_read.value == encounters_df.count()


def test_skewed_keys_are_spread_across_partitions(spark_as_if_large, make_clinic):
    ids = range(6000)
    source = make_clinic(
        patients=[patient(key) for key in ids],
        encounters=[
            visit(i, i if i % 3 else 0, "2023-01-01", provider_id=i) for i in ids
        ],
        billing=[bill(i, i if i % 3 else 0, 10) for i in ids],
    )
    staging = stage(spark_as_if_large, source)
    for df in (staging.encounters, staging.billing, staging.billed_visits):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == len(ids) and max(partition_sizes) < len(ids) / 5


def test_staging_samples_each_table_for_hot_keys_once(
    spark_as_if_large, messy_clinic, monkeypatch
):
    sampled_columns = []
    monkeypatch.setattr(
        skew, "hot_keys", lambda keys: sampled_columns.extend(keys.columns) or []
    )
    staging = stage(spark_as_if_large, messy_clinic)
    assert (
        staging.tables()
        and staging.visits_with_payer
        and staging.billed_visits_in(2023)
    )
    assert sorted(sampled_columns) == ["encounter_id", "patient_id"]


def test_patient_risk_is_repartitioned_before_sort_sampling(spark_as_if_large, clinic):
    plan = get_query_plan(queries.patient_risk(spark_as_if_large, clinic))
    exchanges = re.findall(r"Arguments: (\w+)[Pp]artitioning\(", plan)
    assert exchanges[-2:] == ["RoundRobin", "range"]


def test_page_rank_salts_join_keys_of_high_degree_nodes(spark):
    edges = spark.range(1, 3000).select(F.lit(0).cast("long"), "id", F.lit(1))
    edges = edges.toDF("source", "target", "weight")
    key_counts_df = (
        graph._transition_probabilities(edges, graph._degrees(edges))
        .groupBy("source", "lane")
        .count()
    )
    assert key_counts_df.agg(F.max("count")).first()[0] < 2 * graph.EDGES_PER_SALT
    scores = dict(
        graph.page_rank(edges, 1, damping=0.5).select("node", "score").collect()
    )
    assert scores[0] == pytest.approx((1 - 0.5 / 3000) / 3000)
    assert scores[7] == pytest.approx(scores[0] + 0.5 / 3000 / 2999, rel=1e-9)
