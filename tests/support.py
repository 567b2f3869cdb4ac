"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward import catalog, schema

TABLES = (
    *schema.RAW_TABLES,
    schema.ENCOUNTER_CHANGES,
    schema.BILLING_CHANGES,
    schema.BILL_SUBMISSIONS,
    schema.PAYMENT_POSTINGS,
    schema.DUMP_FILES,
    schema.EXPORT_ROWS,
)

PARSERS = {
    schema.DATE: date.fromisoformat,
    schema.TIMESTAMP: datetime.fromisoformat,
    schema.AMOUNT: Decimal,
}

# Simulate large-table query plans by disabling automatic broadcasts and partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_parquet_file(
    path: Path, table: schema.Table, records: Iterable[Mapping]
) -> None:
    """Write records as one Parquet file. Dates, timestamps and amounts may be given as strings."""

    def parse_field(record: Mapping, field: schema.Field):
        value = record.get(field.name)
        parser = PARSERS.get(field.dtype)
        return parser(str(value)) if parser and value is not None else value

    rows = [
        {field.name: parse_field(record, field) for field in table.fields}
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_clinic_tables(folder: Path, **records: Iterable[Mapping]) -> str:
    """Write all tables to the folder and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, records.pop(table.name, [])
        )
    assert not records, f"unknown tables: {list(records)}"
    return str(folder)


def patient(patient_id: int, **columns) -> dict:
    defaults = {
        "first_name": "Pat",
        "last_name": f"No{patient_id:03}",
        "insurance_type": "Plan A",
    }
    return {
        "patient_id": patient_id,
        "intake_date": "2020-01-01",
        **defaults,
        **columns,
    }


def provider(provider_id: int, **columns) -> dict:
    defaults = {
        "first_name": "Doc",
        "last_name": f"No{provider_id:03}",
        "role": "Counselor",
    }
    return {"provider_id": provider_id, **defaults, **columns}


def visit(encounter_id: int, patient_id: int | None, visit_date, **columns) -> dict:
    fields = {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        "visit_date": visit_date,
    }
    return {**fields, "provider_id": 1, "show_status": "Attended", **columns}


def bill(billing_id: int, encounter_id: int | None, amount_paid, **columns) -> dict:
    fields = {
        "billing_id": billing_id,
        "encounter_id": encounter_id,
        "amount_paid": amount_paid,
    }
    return {**fields, "amount_billed": 1000, "insurance_type": "Plan A", **columns}


def change(
    change_id: int, changed_at: str, record: Mapping, change_type: str = "upsert"
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "exported_at": changed_at,
    }
    return {**metadata, "change_type": change_type, **record}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, converting dates, timestamps and decimals to strings."""

    def format_value(value):
        return str(value) if isinstance(value, (date, Decimal)) else value

    return [
        tuple(map(format_value, row))
        for row in df.select(*(columns or ["*"])).collect()
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows, excluding floating-point values from the sort key."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def run_reference_sql(folder: str, statement: str, **query_names: str) -> list[tuple]:
    """Run a statement in DuckDB, replacing each ``{placeholder}`` with the named reference query."""
    subqueries = {
        placeholder: f"({catalog.get_reference_sql(name)})"
        for placeholder, name in query_names.items()
    }
    with connect_duckdb(folder) as connection:
        return connection.sql(statement.format(**subqueries)).fetchall()


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, query_name: str) -> None:
    """Assert that the schema and rows match the named reference query run on the folder's tables."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(catalog.get_reference_sql(query_name))
        types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = list(
            zip(expected.columns, (SPARK_TYPE_NAMES.get(t, t) for t in types))
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
