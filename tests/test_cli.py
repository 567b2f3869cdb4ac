from datetime import date

import pytest

from tallyward import cli
from tests.support import assert_matches_sql


def test_parameters_become_typed_options():
    args = cli.build_parser().parse_args(
        ["run_workflow", "dumps", "out", "--year", "2022", "--as-of", "2023-01-31"]
    )
    assert (args.dumps, args.target) == ("dumps", "out")
    assert (args.year, args.as_of) == (2022, date(2023, 1, 31))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) <= set(capsys.readouterr().out.split())


def test_result_is_printed_or_written_to_output(spark, small_clinic, target, capsys):
    cli.main(["discharge_breakdown", small_clinic])
    assert "Still Active" in capsys.readouterr().out
    cli.main(["discharge_breakdown", small_clinic, "--output", target])
    assert_matches_sql(spark.read.parquet(target), small_clinic, "discharge_breakdown")


def test_load_dumps_output_is_valid_source_for_other_jobs(
    spark, tmp_path, target, capsys
):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    # Synthetic test data.
    (dump_dir / "bills.sql").write_text(
        "INSERT INTO billing VALUES\n(1,2,'Plan A',10,12.5,NULL);\n"
    )
    cli.main(["load_dumps", str(dump_dir), target])
    cli.main(["load_tables", target, f"{tmp_path}/copy"])
    cli.main(["overpaid_bills", f"{tmp_path}/copy"])
    assert "|2.50" in capsys.readouterr().out
