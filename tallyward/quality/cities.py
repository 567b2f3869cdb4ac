"""Frequency-based spelling correction for manually entered city names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import standardize
from tallyward.operators.relational import first_matching_label, join_groups
from tallyward.sources.workspace import materialize

# Postal abbreviations of words that are common in place names.
ABBREVIATIONS = {
    "BCH": "BEACH",
    "FLS": "FALLS",
    "FLTS": "FLATS",
    "FT": "FORT",
    "HLS": "HILLS",
    "HTS": "HEIGHTS",
    "JCT": "JUNCTION",
    "LK": "LAKE",
    "MT": "MOUNT",
    "MTN": "MOUNTAIN",
    "SPG": "SPRING",
    "SPGS": "SPRINGS",
    "ST": "SAINT",
    "VLG": "VILLAGE",
    "VLY": "VALLEY",
}

# A name one common typo (omitted, doubled or transposed letter) away from another is corrected if
# its count is at most a third of the other's, and at most two patients plus 2% of the other's.
# Other single-character edits often distinguish real places, so their threshold is much lower.
TYPO_FREQUENCY_RATIO = 3
SLIP_ALLOWANCE, SLIP_RATE = 2, 0.02
OTHER_EDIT_RATE = 0.005


def city_name_repair(patients: DataFrame) -> DataFrame:
    """Map each standardized ``city`` to its ``repaired_city``, ``repair`` type and patient count.

    A name is 'cleaned' if notes, spacing or abbreviations were normalized, and 'respelled' if it is
    a rare single-edit variant of a frequent name. Join the result to staged patients on ``city``.
    """
    spellings = materialize(
        patients.groupBy(standardize("city").alias("city"))
        .agg(F.count("*").alias("patient_count"))
        .withColumn("name", _normalize_city_name(F.col("city")))
    )
    name_counts = (
        spellings.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.sum("patient_count").alias("patients"))
    )
    repair_conditions = {
        "missing": F.isnull("name"),
        "respelled": F.isnotnull("correct"),
        "cleaned": F.col("name") != F.col("city"),
    }
    return join_groups(
        spellings,
        _resolve_correction_chains(_find_typo_corrections(name_counts)),
        ["name"],
        "left",
    ).select(
        "city",
        F.coalesce("correct", "name").alias("repaired_city"),
        first_matching_label(repair_conditions, otherwise="unchanged").alias("repair"),
        "patient_count",
    )


def _normalize_city_name(city: Column) -> Column:
    """Strip parenthetical notes, normalize separators and expand abbreviations; null if empty."""
    abbreviation_map = F.create_map(
        *(F.lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    words = F.regexp_extract_all(
        F.regexp_replace(city, r"(?s)\(.*", ""), F.lit(r"[^\s\h.]+"), 0
    )
    expanded = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word)
    )
    return F.nullif(F.array_join(expanded, " "), F.lit(""))


def _find_typo_corrections(name_counts: DataFrame) -> DataFrame:
    """Map each misspelled ``name`` to its most frequent candidate correction.

    Hashed single-edit variants serve as blocking keys, which avoids pairwise comparison. Names are
    indexed by these keys, keeping only the most frequent candidate per key, and each name then
    joins to the index on its own lookup keys.
    """
    name = F.col("name")

    def char_at(i: Column) -> Column:
        return F.substring(name, i, 1)

    def delete_char(i: Column) -> Column:
        return F.overlay(name, F.lit(""), i, 1)

    def transpose_chars(i: Column) -> Column:
        return F.overlay(name, F.concat(char_at(i + 1), char_at(i)), i, 2)

    def mask_char(i: Column) -> Column:
        return F.overlay(name, F.lit("."), i, 1)

    def is_inside_word(i: Column) -> Column:
        return (i > 1) & (char_at(i - 1) != " ")

    def is_doubled(i: Column) -> Column:
        return char_at(i) == char_at(i + 1)

    def build_key(kind: str, text: Column, is_common_typo: Column | bool) -> Column:
        return F.struct(
            F.xxhash64(F.lit(kind), text).alias("form"),
            F.lit(is_common_typo).alias("slip"),
        )

    def map_positions(func: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(name)), func)

    index_keys = F.concat(
        F.array(build_key("whole", name, True)),
        map_positions(
            lambda i: build_key("shortened", delete_char(i), is_inside_word(i))
        ),
        map_positions(lambda i: build_key("masked", mask_char(i), False)),
    )
    lookup_keys = F.concat(
        F.array(build_key("shortened", name, True)),
        map_positions(lambda i: build_key("whole", delete_char(i), is_doubled(i))),
        map_positions(lambda i: build_key("whole", transpose_chars(i), True)),
        map_positions(lambda i: build_key("masked", mask_char(i), False)),
    )
    candidates = (
        name_counts.select(
            F.struct("patients", "name").alias("offer"), F.inline(index_keys)
        )
        .groupBy("form", F.col("slip").alias("offer_slip"))
        .agg(F.max("offer").alias("offer"))
    )
    name_freq = F.col("patients")
    candidate_freq = F.col("offer.patients")
    typo_threshold = F.least(
        candidate_freq / TYPO_FREQUENCY_RATIO,
        SLIP_ALLOWANCE + candidate_freq * SLIP_RATE,
    )
    is_common_typo = F.col("slip") & F.col("offer_slip")
    return (
        join_groups(
            name_counts.select("name", "patients", F.inline(lookup_keys)),
            candidates,
            ["form"],
        )
        .filter(
            name_freq
            <= F.when(is_common_typo, typo_threshold).otherwise(
                candidate_freq * OTHER_EDIT_RATE
            )
        )
        .groupBy("name")
        .agg(F.max("offer")["name"].alias("correct"))
    )


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve corrections transitively. Chains are short, as frequency rises sharply per step."""
    while True:
        corrections = materialize(corrections)
        next_hops = corrections.join(
            corrections.toDF("correct", "further"), "correct", "left"
        )
        if next_hops.filter(F.isnotnull("further")).isEmpty():
            return corrections
        corrections = next_hops.select(
            "name", F.coalesce("further", "correct").alias("correct")
        )
