"""Tests for SQL dump ingestion. The dump text is synthetic, and some is intentionally malformed."""

from pathlib import Path

import pytest

from tallyward.plans import queries, workflow
from tallyward.plans.load import load_dump
from tallyward.schema import DUMP_FILES, RAW_TABLES
from tallyward.session import settings
from tallyward.sources.dump import (
    read_tuples_from_archive,
    read_tuples_from_folder,
    unpack_archive,
)
from tallyward.sources.raw import RawLayer
from tallyward.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_query_plan,
    collect_rows,
    run_reference_sql,
)

PATIENT_VALUES = "'Pat','Doe',NULL,NULL,'Avon','Plan A',NULL,'2023-01-01',NULL,NULL"


def write_dumps(folder: Path, **files: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.sql").write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def make_visit_tuple(encounter_id, patient_id, visit_date: str = "2023-05-01") -> str:
    return f"({encounter_id},{patient_id},1,'{visit_date}',NULL,NULL,50,'Attended'),"


def test_parser_preserves_quotes_commas_and_quoted_null(spark, make_clinic, target):
    lines = [
        "(0,'no header yet'),",
        "INSERT INTO diagnoses VALUES",
        "(1,'O''Neil'),",
        "('2','NULL'),",
        "(NULL,''),",
        "-- (4,'commented out'),",
        "(5,' a),(b; -- \\'),",
        "(006,7.50);",
        "(7,'cut off",
        "(8,'a','b'),",
        "(9, 'spaced'),",
        "(1.5,'x'),",
        "INSERT INTO notes VALUES",
        "(10,'other table');",
    ]
    source = make_clinic(dump_files=[{"file_id": 1, "sql_text": "\n".join(lines)}])
    ingested = queries.ingest_insert_dump(spark, source, "diagnoses", target)

    assert sort_rows(ingested.drop("file_id").collect()) == [
        (3, 1, "O'Neil"),
        (4, 2, "NULL"),
        (5, None, ""),
        (7, 5, " a),(b; -- \\"),
        (8, 6, "7.50"),
    ]
    rejected = spark.read.parquet(f"{target}/unreadable_diagnoses.parquet")
    assert sort_rows(collect_rows(rejected, "line_no", "outcome", "text")) == [
        (9, "malformed", lines[8]),
        (10, "malformed", lines[9]),
        (11, "malformed", lines[10]),
        (12, "bad_value", lines[11]),
    ]


def test_very_long_value_is_fully_parsed(spark, tmp_path, target):
    lines = ["INSERT INTO diagnoses VALUES", "(1,'" + "a''" * 200_000 + "');"]
    counts = load_dump(
        read_tuples_from_folder(spark, write_dumps(tmp_path / "in", a=lines)), target
    )
    assert collect_rows(counts) == [("diagnoses", "bad_value", 1)]


def test_line_numbers_and_headers_carry_across_blocks(spark, messy_clinic, target):
    archive = read_table(spark, messy_clinic, DUMP_FILES)
    columns = ("file_id", "line_no", "table_name", "text")
    expected = collect_rows(read_tuples_from_archive(archive), *columns)
    assert_same_rows(
        collect_rows(read_tuples_from_archive(archive, block_lines=7), *columns),
        expected,
    )

    unpack_archive(archive, target)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(
            collect_rows(read_tuples_from_folder(spark, target), *columns), expected
        )


def test_key_constraints_are_enforced_across_files_in_numeric_order(
    spark, tmp_path, target
):
    dump_dir = write_dumps(
        tmp_path / "new dumps+50%",
        part10=[
            "INSERT INTO encounters VALUES",
            make_visit_tuple(1, 1, "2023-10-10"),
            make_visit_tuple(2, 1),
        ]
        + [
            "INSERT INTO patients VALUES",
            f"(01,{PATIENT_VALUES}),",
            f"(NULL,{PATIENT_VALUES});",
        ],
        part9=[
            "INSERT INTO encounters VALUES",
            make_visit_tuple("001", 1),
            make_visit_tuple(2, 404),
        ]
        + [
            make_visit_tuple(3, "NULL"),
            "INSERT INTO diagnoses VALUES",
            "(1,'F10'),",
            "(1,'F10');",
        ],
    )
    for _ in range(2):
        load_dump(read_tuples_from_folder(spark, dump_dir), target)

    raw = RawLayer.read(spark, target)
    assert sort_rows(
        collect_rows(raw.encounters, "encounter_id", "patient_id", "visit_date")
    ) == [
        (1, 1, "2023-05-01"),
        (2, 1, "2023-05-01"),
        (3, None, "2023-05-01"),
    ]
    assert collect_rows(raw.diagnoses) == [(1, "F10"), (1, "F10")]
    quarantine = spark.read.parquet(f"{target}/quarantine.parquet").collect()
    actual = [
        (row.file_name.split(dump_dir)[1], row.line_no, row.outcome)
        for row in quarantine
    ]
    assert sorted(actual) == [
        ("/part10.sql", 2, "duplicate_key"),
        ("/part10.sql", 6, "null_key"),
        ("/part9.sql", 3, "unknown_patient"),
    ]


def test_every_tuple_is_loaded_or_quarantined(spark, messy_clinic, target):
    queries.load_raw_from_dump(spark, messy_clinic, target)
    outcomes = run_reference_sql(messy_clinic, "FROM {tuples}", tuples="dump_outcomes")

    quarantine = spark.read.parquet(f"{target}/raw/quarantine.parquet")
    rejected = [
        (file, line, outcome)
        for file, line, *_, outcome in outcomes
        if outcome != "loaded"
    ]
    assert_same_rows(
        collect_rows(quarantine, "file_id", "line_no", "outcome"), rejected
    )
    assert len({outcome for *_, outcome in rejected}) == 5
    for table in RAW_TABLES:
        loaded = [
            values
            for *_, name, values, outcome in outcomes
            if name == table.name and outcome == "loaded"
        ]
        first_column = collect_rows(
            read_table(spark, f"{target}/raw", table), table.columns[0]
        )
        assert_same_rows(
            first_column, [(values[0] and int(values[0]),) for values in loaded]
        )


def test_workflow_resumes_after_interruption_and_detects_new_dumps(
    spark, tmp_path, target, monkeypatch
):
    dump_dir = write_dumps(
        tmp_path / "dumps",
        a=["INSERT INTO patients VALUES", f"(1,{PATIENT_VALUES});"]
        + ["INSERT INTO encounters VALUES", make_visit_tuple(1, 1)]
        + ["INSERT INTO billing VALUES", "(1,1,'Plan A',100,80.5,'Settled');"],
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(workflow, "publish_reports", interrupt)
        with pytest.raises(InterruptedError):
            workflow.run_workflow(spark, dump_dir, target)
    with monkeypatch.context() as patch:
        for completed_step in ("load_dump", "validate", "StagingLayer"):
            patch.setattr(workflow, completed_step, interrupt)
        assert collect_rows(workflow.run_workflow(spark, dump_dir, target)) == [
            (2023, 1, "80.50", "80.5")
        ]
    assert spark.read.parquet(f"{target}/reports/control_totals.parquet").count() == 14

    write_dumps(
        Path(dump_dir),
        b=["INSERT INTO billing VALUES", "(2,1,'Plan A',100,20,'Settled');"],
    )
    assert collect_rows(workflow.run_workflow(spark, dump_dir, target)) == [
        (2023, 2, "100.50", "50.3")
    ]


def test_readers_handle_bom_consistently_and_scan_files_once(
    spark, make_clinic, target
):
    statement = "INSERT INTO diagnoses VALUES\n(1,'F10.1');"
    source = make_clinic(
        dump_files=[{"file_id": 1, "sql_text": f"\ufeff{statement}\n{statement}"}]
    )
    archive = read_table(spark, source, DUMP_FILES)
    unpack_archive(archive, target)
    for tuples in (
        read_tuples_from_archive(archive),
        read_tuples_from_folder(spark, target),
    ):
        actual = sorted((row.line_no, row.table_name) for row in tuples.collect())
        assert actual == [(2, None), (4, "diagnoses")]
        assert (
            get_query_plan(tuples).partition("== Initial Plan ==")[0].count("Scan ")
            == 1
        )
