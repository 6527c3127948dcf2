"""Numeric expressions that handle edge cases: NaN, division by zero and 64-bit overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(number) < float("inf")


def is_even(number: Column) -> Column:
    return F.pmod(number, F.lit(2)) == 0


def to_wide_decimal(integer: Column) -> Column:
    """Cast an integer to decimal so that sums are exact and cannot overflow."""
    return integer.cast("decimal(20, 0)")


def floor_to_power(count: Column, base: int) -> Column:
    """Round a positive count down to the nearest power of ``base``.

    Uses the digit count because a floating-point logarithm can fall just below an integer.
    """
    n_digits = F.length(F.conv(count.cast("string"), 10, base))
    return F.conv(F.rpad(F.lit("1"), n_digits, "0"), base, 10).cast("bigint")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def harmonic_mean(x: Column, y: Column) -> Column:
    """Return the harmonic mean of two non-negative numbers, or 0 if both are 0."""
    return ratio_or_zero(2 * x * y, x + y)


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow whole-stage codegen."""
    return F.expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(length))
    )
