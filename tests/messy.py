"""Generate a small, deliberately dirty clinic dataset. All names and records are synthetic.

The data has nulls in nullable columns, ties, duplicate names, and extreme ids, dates and amounts.
It is skewed: one patient, provider, encounter and change key each cover about a third of a table.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from tallyward import schema
from tests.support import write_clinic_tables

NAMES = [
    "Ana",
    "ana ",
    "O'Neil",
    "Zoë",
    "",
    "NULL",
    "a,b",
    'say "hi"',
    "𠮷",
    "ﬀ",
    "x);--",
    "Ünal",
]
CITIES = [
    "Avon",
    "avon",
    " Avon ",
    "New  Avon",
    "New   Avon",
    "\tAvon",
    "Avon\xa0",
    "  ",
    "Peña",
]
PAYERS = ["Plan A", "Plan A", "Plan B", "plan a", ""]
STATUSES = ["No Show"] * 5 + ["Attended"] * 3 + ["Cancelled", "No Show "]
REASONS = [None, None, "Goals Met", "Coverage Denied", "Still Active", ""]
AMOUNTS = ["0", "0.01", "0.05", "-20", "99.99", "100", "100.01", "150", "99999999.99"]
INVALID_VALUES = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.005",
    "٣",
    "9" * 19,
    "2023-02-29",
    "0000-01-01",
    "é" * 256,
]


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.patient_ids = self._ids(60)
        self.provider_ids = self._ids(14)
        self.encounter_ids = self._ids(900)
        self.billing_ids = self._ids(900)

    def write(self, folder: Path) -> str:
        return write_clinic_tables(
            folder,
            patients=[self.patient(key) for key in self.patient_ids],
            providers=[self.provider(key) for key in self.provider_ids],
            encounters=[self.encounter(key) for key in self.encounter_ids],
            billing=[self.bill(key) for key in self.billing_ids],
            diagnoses=[self.diagnosis() for _ in range(200)],
            encounter_changes=self.changes(self.encounter, self.encounter_ids),
            billing_changes=self.changes(self.bill, self.billing_ids),
            dump_files=self.dump_files(),
            export_rows=self.export_rows(),
            bill_submissions=[self.submission(key) for key in self._ids(1200)],
            payment_postings=self.postings(),
        )

    def _ids(self, count: int) -> list[int]:
        ids = [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            *self.random.sample(range(1, 10 * count), count - 4),
        ]
        self.random.shuffle(ids)
        return ids

    def _any(self, values: list):
        return None if self.random.random() < 0.05 else self.random.choice(values)

    def _link(self, ids: list[int]) -> int | None:
        orphan_id = 10**12 + self.random.randrange(3)
        return self._any([ids[0]] * 7 + [orphan_id] + self.random.choices(ids, k=12))

    def _day(self, start_date: str, steps: int, step_days: int) -> date | None:
        if self.random.random() < 0.02:
            return self.random.choice(
                [date(1, 3, 1), date(1582, 10, 10), date(9998, 12, 31)]
            )
        start = date.fromisoformat(start_date)
        return self._any(
            [start + timedelta(days=step_days * step) for step in range(steps)]
        )

    def patient(self, key: int | None) -> dict:
        return {
            "patient_id": key,
            "first_name": self._any(NAMES[:4]),
            "last_name": self._any(NAMES),
            "date_of_birth": self._any(["1900-01-01", "1934-12-31", "1935-01-01"]),
            "gender": self._any(["F", "M"]),
            "city": self._any(CITIES),
            "insurance_type": self._any(PAYERS),
            "referral_source": self._any(["Walk-In", "Court"]),
            "intake_date": self._day("2020-12-30", 4, 200),
            "discharge_date": self._day("2020-12-30", 8, 213),
            "discharge_reason": self._any(REASONS),
        }

    def provider(self, key: int | None) -> dict:
        return {
            "provider_id": key,
            "first_name": self._any(NAMES[:2]),
            "last_name": self._any(NAMES[7:10]),
            "role": self._any(["Counselor", "Prescriber"]),
            "hire_date": self._day("2021-01-01", 4, 300),
        }

    def encounter(self, key: int | None) -> dict:
        return {
            "encounter_id": key,
            "patient_id": self._link(self.patient_ids),
            "provider_id": self._link(self.provider_ids),
            "visit_date": self._day("2021-12-07", 33, 30),
            "visit_type": self._any(["Session", "Review"]),
            "department": self._any(["Counseling", "Prescribing", ""]),
            "duration_minutes": self._any([-5, 0, 50, 2**31 - 1]),
            "show_status": self._any(STATUSES),
        }

    def bill(self, key: int | None) -> dict:
        return {
            "billing_id": key,
            "encounter_id": self._link(self.encounter_ids),
            "insurance_type": self._any(PAYERS),
            "amount_billed": self._any(AMOUNTS + ["150"] * 9),
            "amount_paid": self._any(AMOUNTS[:-1]),
            "payment_status": self._any(["Settled", "Denied"]),
        }

    def submission(self, key: int) -> dict:
        return {
            "submission_id": key,
            "billing_id": self._link(self.billing_ids),
            "submitted_date": self._day("2024-02-25", 135, 1),
        }

    def postings(self) -> list[dict]:
        entries = [
            {
                "posting_id": key,
                "billing_id": self._link(self.billing_ids),
                "posted_date": self._day("2024-04-01", 12, 10),
                "amount_received": self._any(AMOUNTS),
                "amount_written_off": self._any(["0", "50", "-20"]),
            }
            for key in self._ids(900)
        ]
        return entries + self.random.choices(entries, k=90)

    def diagnosis(self) -> dict:
        codes = ["F10.1", "F10.1 ", "F101", "F32.0", "F41.1", "f41.1", "", "𠮷", "ﬀ"]
        return {
            "patient_id": self._link(self.patient_ids),
            "icd_code": self._any(codes),
        }

    def changes(self, make_row, ids: list[int]) -> list[dict]:
        change_feed = []
        for change_id in self._ids(300):
            row = make_row(self._link(ids) or 0)
            is_delete = self.random.random() < 0.25
            change_feed.append(
                {
                    "change_id": change_id,
                    "changed_at": f"2024-07-0{self.random.randint(1, 4)} 02:30:00",
                    "exported_at": f"2024-08-0{self.random.randint(1, 9)} 00:00:00",
                    "change_type": (
                        "delete" if is_delete else self.random.choice(["upsert", "fix"])
                    ),
                    **dict(list(row.items())[: 1 if is_delete else None]),
                }
            )
        return change_feed + self.random.choices(change_feed, k=40)

    def _text_record(self, table: schema.Table) -> list[str | None]:
        """Generate a record as strings, occasionally with an invalid, missing or extra field."""
        make_row, ids = {
            "patients": (self.patient, self.patient_ids),
            "providers": (self.provider, self.provider_ids),
            "encounters": (self.encounter, self.encounter_ids[:150]),
            "billing": (self.bill, self.billing_ids),
            "diagnoses": (lambda _: self.diagnosis(), [0]),
        }[table.name]
        row = make_row(self._link(ids))
        values = [
            None if row.get(name) is None else str(row[name]) for name in table.columns
        ]
        if values[0] and values[0].isdigit() and self.random.random() < 0.1:
            values[0] = "00" + values[0]
        if self.random.random() < 0.15:
            values[self.random.randrange(len(values))] = self.random.choice(
                INVALID_VALUES
            )
        return self.random.choice([values] * 20 + [values[:-1], values + ["1"]])

    def export_rows(self) -> list[dict]:
        tables = self.random.choices(schema.RAW_TABLES, k=500)
        return [
            {
                "row_id": row_id,
                "table_name": self._any([table.name] * 20 + [table.name.upper()]),
                "field_values": self._any([self._text_record(table)] * 20 + [[]]),
            }
            for row_id, table in enumerate(tables)
        ]

    def _tuple_line(self, table: schema.Table) -> str:
        def to_sql_literal(value: str | None) -> str:
            if value is None:
                return "NULL"
            if (
                value.lstrip("-").replace(".", "").isdigit()
                and self.random.random() < 0.8
            ):
                return value
            return "'" + value.replace("'", "''") + "'"

        line = "(" + ",".join(map(to_sql_literal, self._text_record(table))) + ")"
        malformed_lines = [
            line,
            line + ", ",
            line + ";\r",
            "-- " + line + ",",
            line[: len(line) // 2],
        ]
        return self.random.choice(
            [line + ","] * 30 + [line + ";"] * 5 + malformed_lines
        )

    def dump_files(self) -> list[dict]:
        files = [{"file_id": 7, "sql_text": None}, {"file_id": 8, "sql_text": ""}]
        for file_id in (10, 9, -3, 100):
            lines = [self._tuple_line(schema.PATIENTS)]
            for table in self.random.sample(schema.RAW_TABLES * 2, 10):
                header = f"INSERT INTO {table.name} VALUES"
                invalid_headers = [
                    header + " ",
                    "-- " + header,
                    "INSERT INTO notes VALUES",
                ]
                lines.append(self.random.choice([header] * 15 + invalid_headers))
                lines += [self._tuple_line(table) for _ in range(25)]
            text = "\n".join(lines)
            files.append(
                {
                    "file_id": file_id,
                    "file_name": self._any(["a.sql"]),
                    "sql_text": text,
                }
            )
        return files
