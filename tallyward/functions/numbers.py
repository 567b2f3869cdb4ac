"""Exact arithmetic for money, rates and thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
WIDE_INTEGER = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for reported totals, treating null as zero."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return to_money(F.sum(amount))


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Divide integers or decimals, rounding half away from zero. Division by zero returns null.

    Doubles would misround ties such as 28.75, and decimal division applies its own rounding.
    Truncating the quotient to ``scale + 1`` decimal places first avoids double rounding.
    """
    working_scale = scale + 1
    scaled = as_column(numerator) * F.lit(Decimal(10**working_scale))
    truncated = F.call_function("div", scaled, F.nullifzero(denominator))
    return (truncated * F.lit(Decimal(1).scaleb(-working_scale))).cast(
        f"decimal(20,{scale})"
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` to one decimal place, or null if ``total`` is zero.

    The result may be negative or exceed 100.
    """
    return ratio(as_column(part) * 100, total, 1)


def share(part: Column | str, total: Column | str) -> Column:
    """Return ``percent`` as ``decimal(4,1)``, for a ``part`` between zero and ``total``."""
    return percent(part, total).cast("decimal(4,1)")


def square(value: Column | str) -> Column:
    """Square an integer, using a decimal type wide enough to sum the results."""
    decimal_value = as_column(value).cast(WIDE_INTEGER)
    return decimal_value * decimal_value


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, sum and sum of squares of an integer population.

    Unlike a floating-point standard deviation, these sums do not depend on row order, so
    comparisons are deterministic even for a value exactly on a threshold.
    """

    size: Column
    total: Column
    squares: Column

    @classmethod
    def from_struct(cls, struct: Column) -> Moments:
        return cls(struct["size"], struct["total"], struct["squares"])

    def to_struct(self) -> Column:
        return F.struct(
            self.size.cast(WIDE_INTEGER).alias("size"),
            self.total.cast(WIDE_INTEGER).alias("total"),
            self.squares.cast(WIDE_INTEGER).alias("squares"),
        )

    def mean(self) -> Column:
        return F.try_divide(self.total.cast("double"), self.size)

    def threshold(self, num_stddevs: float) -> Column:
        """Return the mean plus ``num_stddevs`` population standard deviations."""
        approx_scaled_variance = self.size.cast("double") * self.squares - F.pow(
            self.total, 2
        )
        scaled_variance = F.coalesce(
            self._spread().cast("double"),
            F.greatest(approx_scaled_variance, F.lit(0.0)),
        )
        return F.try_divide(
            self.total + num_stddevs * F.sqrt(scaled_variance), self.size
        )

    def exceeded_by(self, value: Column, num_stddevs: float) -> Column:
        """Check whether ``value`` is strictly greater than ``threshold(num_stddevs)``.

        Both sides are squared and compared as integers, falling back to doubles beyond 38 digits.
        """
        if num_stddevs < 0:
            raise ValueError("The number of standard deviations must not be negative")
        factor = Fraction(str(num_stddevs))
        scaled_deviation = (self.size * value - self.total) * factor.denominator
        squared_limit = F.try_multiply(
            self._spread(), F.lit(Decimal(factor.numerator**2))
        )
        exact_comparison = (
            F.try_multiply(scaled_deviation, F.abs(scaled_deviation)) > squared_limit
        )
        return F.coalesce(exact_comparison, value > self.threshold(num_stddevs))

    def _spread(self) -> Column:
        """Return the variance multiplied by ``size`` squared, or null on overflow."""
        return F.try_multiply(self.size, self.squares) - F.try_multiply(
            self.total, self.total
        )
