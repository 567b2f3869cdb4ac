"""String expressions for formatting names and normalizing manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space; null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def _normalize_spaces(text: Column | str) -> Column:
    return F.trim(F.replace(text, F.lit("  "), F.lit(" ")))


def standardize(text: Column | str) -> Column:
    """Replace double spaces with single spaces, trim and convert to upper case.

    The replacement is a single pass, so three spaces become two. Tabs and non-breaking spaces are
    preserved.
    """
    return F.upper(_normalize_spaces(text))


def tidy(text: Column | str) -> Column:
    """Normalize spaces as ``standardize`` does and convert to title case."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(
        F.transform(F.split(_normalize_spaces(text), " "), capitalize), " "
    )


def diagnosis_family(code: Column | str) -> Column:
    """Extract a code's leading letter and digit (e.g. F3 for mood disorders); null if no match."""
    return F.regexp_substr(F.trim(code), F.lit(r"\A[A-Z][0-9]"))
