"""Schema definitions for the input tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(10, 2)
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the source system's string limit, in code points."""

    name: str
    dtype: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with an optional primary key.

    ``requires_patient`` marks tables whose ``patient_id`` is a foreign key to ``patients``.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    requires_patient: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    def narrowed_to(self, *columns: str) -> Table:
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in columns)
        )


PATIENTS = Table(
    "patients",
    (
        Field("patient_id", ID),
        Field("first_name", TEXT, 255),
        Field("last_name", TEXT, 255),
        Field("date_of_birth", DATE),
        Field("gender", TEXT, 50),
        Field("city", TEXT, 255),
        Field("insurance_type", TEXT, 100),
        Field("referral_source", TEXT, 100),
        Field("intake_date", DATE),
        Field("discharge_date", DATE),
        Field("discharge_reason", TEXT, 100),
    ),
    key="patient_id",
)

PROVIDERS = Table(
    "providers",
    (
        Field("provider_id", ID),
        Field("first_name", TEXT, 255),
        Field("last_name", TEXT, 255),
        Field("role", TEXT, 100),
        Field("specialty", TEXT, 255),
        Field("department", TEXT, 100),
        Field("hire_date", DATE),
    ),
    key="provider_id",
)

ENCOUNTERS = Table(
    "encounters",
    (
        Field("encounter_id", ID),
        Field("patient_id", ID),
        Field("provider_id", ID),
        Field("visit_date", DATE),
        Field("visit_type", TEXT, 100),
        Field("department", TEXT, 100),
        Field("duration_minutes", INT),
        Field("show_status", TEXT, 50),
    ),
    key="encounter_id",
    requires_patient=True,
)

DIAGNOSES = Table(
    "diagnoses",
    (Field("patient_id", ID), Field("icd_code", TEXT, 20)),
    requires_patient=True,
)

BILLING = Table(
    "billing",
    (
        Field("billing_id", ID),
        Field("encounter_id", ID),
        Field("insurance_type", TEXT, 100),
        Field("amount_billed", AMOUNT),
        Field("amount_paid", AMOUNT),
        Field("payment_status", TEXT, 50),
    ),
    key="billing_id",
)

RAW_TABLES = (PATIENTS, PROVIDERS, ENCOUNTERS, DIAGNOSES, BILLING)

# Change feeds start with these CDC metadata columns, followed by the target table's columns.
CHANGE_FIELDS = (
    Field("change_id", ID),
    Field("changed_at", TIMESTAMP),
    Field("exported_at", TIMESTAMP),
    Field("change_type", TEXT),
)
ENCOUNTER_CHANGES = Table("encounter_changes", CHANGE_FIELDS + ENCOUNTERS.fields)
BILLING_CHANGES = Table("billing_changes", CHANGE_FIELDS + BILLING.fields)

# Accounts receivable tables. Postings may be redelivered as exact duplicates.
BILL_SUBMISSIONS = Table(
    "bill_submissions",
    (
        Field("submission_id", ID),
        Field("billing_id", ID),
        Field("submitted_date", DATE),
    ),
    key="submission_id",
)
PAYMENT_POSTINGS = Table(
    "payment_postings",
    (
        Field("posting_id", ID),
        Field("billing_id", ID),
        Field("posted_date", DATE),
        Field("amount_received", AMOUNT),
        Field("amount_written_off", AMOUNT),
    ),
)

# Exports awaiting ingestion: complete SQL dump files, and records with all values as strings.
DUMP_FILES = Table(
    "dump_files",
    (Field("file_id", ID), Field("file_name", TEXT), Field("sql_text", TEXT)),
    key="file_id",
)
EXPORT_ROWS = Table(
    "export_rows",
    (
        Field("row_id", ID),
        Field("table_name", TEXT),
        Field("field_values", ArrayType(TEXT)),
    ),
    key="row_id",
)


def get_raw_table(name: str) -> Table:
    """Look up one of the five raw table definitions by name."""
    for table in RAW_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown table {name!r}; expected one of {[t.name for t in RAW_TABLES]}"
    )
