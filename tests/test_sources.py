from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyward import catalog
from tallyward.plans.load import export_csv, load_tables
from tallyward.schema import DIAGNOSES, RAW_TABLES
from tallyward.session import settings
from tallyward.sources.raw import RawLayer
from tallyward.sources.stored import AppendTable, KeyedTable, StaticTable
from tallyward.sources.tables import SourceError, read_table, write_table
from tallyward.sources.workspace import materialize, shared_folder
from tests.support import assert_same_rows, sort_rows, collect_rows


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, target):
    values = [
        None,
        "",
        "NULL",
        " a ",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
    ]
    values += ["\\N", '\\"', "\0", "﻿x", "#x", " ", ' "a" ', "é𠮷"]
    rows = [*enumerate(values), (None, None), (None, None), (None, "")]
    stored_df = write_table(
        spark.createDataFrame(rows, DIAGNOSES.schema), target, "notes", "csv"
    )
    assert_same_rows(stored_df.collect(), rows)


def test_parquet_and_csv_loads_are_identical_and_idempotent(
    spark, messy_clinic, tmp_path
):
    original = RawLayer.read(spark, messy_clinic)
    export_csv(original, f"{tmp_path}/export")
    for source, file_format in (
        (messy_clinic, "parquet"),
        (f"{tmp_path}/export", "csv"),
    ):
        loaded = load_tables(spark, source, f"{tmp_path}/raw", file_format)
        for table in RAW_TABLES:
            assert loaded.table(table).schema == table.schema
            assert_same_rows(
                loaded.table(table).collect(), original.table(table).collect()
            )


def test_load_error_identifies_missing_table_or_column(
    spark, empty_clinic, tmp_path, target
):
    tables = RawLayer.read(spark, empty_clinic).tables()
    billing_df = tables.pop("billing")
    for file_format in ("parquet", "csv"):
        for name, df in tables.items():
            write_table(df, tmp_path, name, file_format)
        with pytest.raises(SourceError, match="Table billing is missing"):
            load_tables(spark, tmp_path, target, file_format)
        write_table(billing_df.drop("amount_paid"), tmp_path, "billing", file_format)
        with pytest.raises(SourceError, match="lacks the columns amount_paid"):
            load_tables(spark, tmp_path, target, file_format)
    assert not Path(target).exists()


def test_load_rejects_same_source_and_target(spark, make_clinic):
    source = make_clinic()
    with pytest.raises(SourceError, match="into itself"):
        load_tables(spark, source, f"file://{source}/")


def test_raw_layer_from_dataframes_reports_missing_table():
    with pytest.raises(SourceError, match="patients"):
        RawLayer.of().tables()


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert shared_folder(session) == "hdfs:///shared"
    file_path, *_ = materialize(spark.range(3)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file_path


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_jobs_leave_session_config_unchanged(spark, messy_clinic):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    for name in ("yearly_performance", "stream_visit_monitor"):
        catalog.get_all_jobs()[name](session, messy_clinic).collect()
    assert session.conf.getAll == original_conf


def test_csv_without_multiline_values_is_splittable(spark, target):
    rows = [(key, f'a,"{key}"') for key in range(5000)]
    single_partition_df = spark.createDataFrame(rows, DIAGNOSES.schema).coalesce(1)
    write_table(single_partition_df, target, "diagnoses", "csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        loaded_df = read_table(spark, target, DIAGNOSES, "flat-csv")
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 5
        assert_same_rows(loaded_df.collect(), rows)


@pytest.fixture
def codes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), DIAGNOSES.schema)


def with_write_failure(df):
    """Return a DataFrame that raises an error when written."""
    return df.withColumn("icd_code", F.raise_error("stopped").cast("string"))


def test_batch_append_is_idempotent_and_atomic(spark, codes, target):
    table = AppendTable(spark, target, DIAGNOSES.schema)
    assert table.read().collect() == []
    table.append(codes((1, "a")), batch=0)
    with pytest.raises(Exception, match="stopped"):
        table.append(with_write_failure(codes((2, "b"))), batch=1)
    # Simulate a job that failed after writing its files but before committing them.
    codes((9, "lost")).write.mode("append").parquet(f"{target}/batch-00000001/_part=0")
    assert collect_rows(table.read()) == [(1, "a")]

    table.append(codes((2, "b")), batch=1)
    assert collect_rows(table.append(codes((3, "again")), batch=1)) == [(2, "b")]
    assert sort_rows(table.read().collect()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("max_folders", [2, 16])
def test_keyed_table_applies_upserts_and_deletes(spark, codes, target, max_folders):
    partition_key = F.col("patient_id")
    table = KeyedTable(
        spark, target, DIAGNOSES.schema, ["patient_id"], partition_key, max_folders
    )
    table.create(codes((1, "a"), (2, "a"), (None, "a")))
    table.create(codes((5, "ignored")))
    is_deleted = F.col("icd_code") == "gone"
    table.upsert(codes((1, "gone"), (None, "b"), (3, "b")), is_deleted)
    table.upsert(codes((1, "c"), (3, "gone"), (4, "gone")), is_deleted)
    assert sort_rows(table.read(before=2).collect()) == [
        (2, "a"),
        (3, "b"),
        (None, "b"),
    ]
    table.upsert(codes((None, "d")), version=3)
    table.upsert(codes((None, "ignored")), version=3)

    assert sort_rows(table.read().collect()) == [(1, "c"), (2, "a"), (None, "d")]
    lookup_keys_df = codes((2, ""), (2, ""), (3, ""), (None, ""))
    assert sort_rows(table.read(keys_of=lookup_keys_df).collect()) == [
        (2, "a"),
        (None, "d"),
    ]


def test_repeated_upserts_prune_partitions_and_limit_retained_versions(
    spark, codes, target
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, target, DIAGNOSES.schema, ["patient_id"], F.col("patient_id"), 8
        )

    table = open_table()
    expected = dict.fromkeys(range(80), "first")
    table.create(codes(*expected.items()))
    for batch in range(40):
        key, code = batch % 3 * 8 + 5, str(batch)
        table.upsert(spark.sql(f"SELECT {key}L AS patient_id, '{code}' AS icd_code"))
        expected[key] = code
    assert_same_rows(table.read().collect(), expected.items())

    assert all(
        "/_part=5/" in file for file in table.read(keys_of=codes((13, ""))).inputFiles()
    )
    assert len(list(Path(target).glob("*/_part=5"))) <= 8 + 2
    assert [path.parent.name for path in Path(target).glob("*/_part=4")] == [
        "batch-00000000"
    ]
    assert table.superseded() == []
    with pytest.raises(ValueError, match="no longer has a version before 30"):
        table.read(before=30)


def test_superseded_paths_from_previous_runs_are_listed_but_not_deleted(
    spark, codes, target
):
    for version in range(3):
        table = KeyedTable(spark, target, DIAGNOSES.schema, ["patient_id"])
        table.replace(codes((1, str(version))), version)
    assert table.superseded() == [
        f"{target}/_committed/0",
        f"{target}/batch-00000000/_part=0",
    ]
    assert all(Path(path).exists() for path in table.superseded())


def test_static_table_returns_only_partitions_matching_batch(codes):
    table = StaticTable(codes(*((key, "a") for key in range(20))), F.col("patient_id"))
    assert sort_rows(collect_rows(table.near(codes((3, ""))), "patient_id")) == [
        (3,),
        (11,),
        (19,),
    ]
