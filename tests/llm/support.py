"""Helpers and small corpora for testing the text operators. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "digest result RESULT_ row others words line position positions start width gram hash count "
    "group fingerprint prediction part payload a.b `tick`"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long or duplicate text and null, duplicate or extreme ids."""
    shared_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ÉCOLE école İstanbul ǅ ß\u00a0no\u2028break \x1c\x85 😀 日本語 \x00"),
        (6, shared_text),
        (6, shared_text),
        (6, generate_text(2, 30)),
        (7, f"{shared_text.upper()}\n{generate_text(3, 25)}\n"),
        (None, shared_text),
        (None, generate_text(4, 25)),
        (None, None),
        (-(2**63), f"\n\n  {shared_text}\r\n"),
        (2**63 - 1, f"{generate_text(5, 60_000)}\n{shared_text}"),
    ]


def make_corpus(spark, rows, clashing: bool = False):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if clashing:
        extra_columns = [
            docs.doc_id.cast("string").alias(name) for name in CLASHING_COLUMNS
        ]
        docs = docs.select("*", *extra_columns)
    return docs


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
