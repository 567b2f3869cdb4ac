"""Schema validation and type casting for records that arrive as arrays of strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyward.schema import AMOUNT, DATE, ID, INT, RAW_TABLES, TEXT, Table

# Required string format for each type. A cast alone is too lenient: it trims, rounds and parses
# "2023" as a date.
TYPE_PATTERNS = {
    ID: r"\A-?[0-9]+\z",
    INT: r"\A-?[0-9]+\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    AMOUNT: r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z",
}


def fits(
    value: Column, dtype: DataType, max_length: Column | int | None = None
) -> Column:
    """Check whether a string can be stored as ``dtype`` without loss. Null is always valid."""
    if dtype == TEXT:
        is_valid = F.length(value) <= max_length
    else:
        is_valid = value.rlike(TYPE_PATTERNS[dtype]) & value.try_cast(dtype).isNotNull()
    return value.isNull() | is_valid


def find_invalid_columns(values: Column) -> Column:
    """Return the names of columns whose values violate the schema of the row's ``table_name``.

    The column specs are iterated as an array, because one expression per column would generate a
    method too large for the JVM to compile.
    """

    def build_column_specs(table: Table) -> Column:
        specs = (
            (field.name, field.dtype.typeName(), field.max_length)
            for field in table.fields
        )
        spec_array = F.array(*(F.struct(*map(F.lit, spec)) for spec in specs))
        return spec_array.cast(
            "array<struct<name: string, type: string, max_length: int>>"
        )

    def is_invalid(spec: Column, index: Column) -> Column:
        value = F.get(values, index)
        type_name = spec["type"]
        max_length = spec["max_length"]
        supported_types = (TEXT, *TYPE_PATTERNS)
        return ~F.coalesce(
            *(
                F.when(type_name == dtype.typeName(), fits(value, dtype, max_length))
                for dtype in supported_types
            )
        )

    return F.filter(dispatch_by_table(build_column_specs), is_invalid)["name"]


def get_raw_value(values: Column, table: Table, column: str) -> Column:
    """Return a record's raw string value for the given column."""
    return F.get(values, table.columns.index(column))


def cast_columns(values: Column, table: Table) -> list[Column]:
    """Cast the values of a validated record to the table's column types."""
    return [
        F.get(values, i).try_cast(field.dtype).alias(field.name)
        for i, field in enumerate(table.fields)
    ]


def dispatch_by_table(
    build_expr: Callable[[Table], Column], tables: Iterable[Table] = RAW_TABLES
) -> Column:
    """Select the expression for the row's ``table_name``, or null if it is not in ``tables``."""
    table_name = F.col("table_name")
    return F.coalesce(
        *(F.when(table_name == table.name, build_expr(table)) for table in tables)
    )


def has_expected_column_count(values: Column) -> Column:
    """Check whether a record has one value per column of the raw table named by ``table_name``."""
    expected_count = dispatch_by_table(lambda table: F.lit(len(table.fields)))
    return F.coalesce(F.array_size(values) == expected_count, F.lit(False))
