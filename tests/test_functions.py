import math
import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyward.functions.numbers import Moments, percent, ratio
from tallyward.functions.text import standardize, tidy
from tallyward.functions.values import fits
from tallyward.schema import AMOUNT, DATE, ID, INT, TEXT, Field


def applied(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_standardize_replaces_double_spaces_in_one_pass_and_preserves_other_whitespace(
    spark,
):
    expected = {
        " new  avon ": "NEW AVON",
        "New   Avon": "NEW  AVON",
        "\tAvon\xa0": "\tAVON\xa0",
        "peña straße": "PEÑA STRASSE",
        "   ": "",
        None: None,
    }
    assert applied(spark, standardize, expected) == expected


def test_tidy_capitalizes_only_after_spaces(spark):
    expected = {
        "NEW  avon ": "New Avon",
        "o'fallon-élan": "O'fallon-élan",
        "élan": "Élan",
        "": "",
    }
    assert applied(spark, tidy, expected) == expected


def test_ratio_and_percent_round_half_away_from_zero_exactly(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randint(-9999, 9999)) / 100 for _ in range(2000)]
    pairs = [(amount, rng.randint(1, 80)) for amount in amounts]
    # Include a tie lost to floating-point error and a near-tie that double rounding would round up.
    pairs += [(Decimal(23), 80), (Decimal(5 * 10**13 - 1), 10**15), (Decimal(1), -8)]
    df = spark.createDataFrame(pairs, "a decimal(20,2), b long")
    for a, b, ratio_1dp, ratio_2dp, percentage in df.select(
        "a", "b", ratio("a", "b", 1), ratio("a", "b", 2), percent("a", "b")
    ).collect():
        exact = Fraction(a) / b
        assert (ratio_1dp, ratio_2dp) == (
            round_half_up(exact, 1),
            round_half_up(exact, 2),
        )
        assert percentage == round_half_up(100 * exact, 1)


def test_ratio_returns_null_on_division_by_zero(spark):
    assert spark.range(1).select(ratio(F.lit(1), "id", 1)).first()[0] is None


def make_moments(counts: dict[int, int]) -> Moments:
    sums = (
        sum(count * value**power for value, count in counts.items())
        for power in range(3)
    )
    return Moments.from_struct(
        Moments(*(F.lit(Decimal(total)) for total in sums)).to_struct()
    )


@pytest.mark.parametrize("population", [1, 10**9])
def test_value_equal_to_threshold_does_not_exceed_it(spark, population):
    moments = make_moments({1: 9 * population, 14: 4 * population})
    outliers = spark.range(-20, 17).filter(moments.exceeded_by(F.col("id"), 1.5))
    assert outliers.select("id", moments.threshold(1.5)).collect() == [
        (15, 14.0),
        (16, 14.0),
    ]


def test_threshold_handles_overflow_of_exact_squares(spark):
    moments = make_moments({10: 10**11, 10**15: 1})
    df = spark.createDataFrame([(10,), (10**15,)], "value long")
    assert df.filter(moments.exceeded_by(F.col("value"), 1.5)).collect() == [(10**15,)]


@pytest.mark.parametrize(
    "field, fitting, misfitting",
    [
        (
            Field("c", ID),
            ["-9223372036854775808", "0" * 30 + "7"],
            ["9223372036854775808", "٣"],
        ),
        (
            Field("c", INT),
            ["2147483647", "-0"],
            ["2147483648", "+1", " 1", "1\n", "1.0", ""],
        ),
        (
            Field("c", DATE),
            ["2024-02-29", "0001-01-01"],
            ["2023-02-29", "0000-01-01", "2023-1-1"],
        ),
        (
            Field("c", AMOUNT),
            ["-99999999.99", "5", "5.1"],
            ["100000000", "5.", ".5", "1.005"],
        ),
        (Field("c", TEXT, 2), ["", "𠮷𠮷"], ["ab "]),
    ],
)
def test_fits_validates_values_without_coercion(spark, field, fitting, misfitting):
    expected = {
        None: True,
        **dict.fromkeys(fitting, True),
        **dict.fromkeys(misfitting, False),
    }
    is_valid = partial(fits, dtype=field.dtype, max_length=field.max_length)
    assert applied(spark, is_valid, expected) == expected
