"""Ratio and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply half-even rounding to the scaled double to avoid cumulative rounding bias."""
    scale = 10**decimals
    return rint(value * scale) / scale


def ratio(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Divide two counts. Return null for a zero denominator, since a rate of 0 would be misleading."""
    value = try_divide(numerator, denominator)
    return value if decimals is None else round_half_even(value, decimals)
