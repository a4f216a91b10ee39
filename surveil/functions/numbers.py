"""Numeric parsing, rate calculation and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    format_string,
    rint,
    signum,
    try_divide,
    when,
)

from surveil.functions.text import strip

PER_100K = 100_000

_SHORT_INTEGER = r"\A[0-9]{1,9}\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, else null. A plain cast would accept ``45d``, ``NaN`` and ``inf``."""
    trimmed = strip(text)
    # Fast path: most values are short digit strings that need neither trimming nor the slower double parser.
    number = when(text.rlike(_SHORT_INTEGER), text.try_cast("int"))
    number = number.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    return nullify_out_of_range(number, -sys.float_info.max, sys.float_info.max)


def to_whole_number(text: Column) -> Column:
    """Parse with ``to_number`` and truncate toward zero; return null on 32-bit overflow."""
    return to_number(text).try_cast("int")


def nullify_out_of_range(value: Column, low: float, high: float) -> Column:
    """Replace sentinels and other values outside the inclusive range with null."""
    return when(value.between(low, high), value)


def round_half_even(value: Column, digits: int) -> Column:
    """Round the scaled double half to even, matching NumPy: 6.25 rounds to 6.2."""
    scale = float(10**digits)
    return rint(value * scale) / scale


def rate_per(
    count: Column | str,
    denominator: Column | str,
    scale: int,
    digits: int | None = None,
) -> Column:
    """Return ``count / denominator * scale``, rounded if ``digits`` is given; null if the denominator is null or 0."""
    rate = try_divide(count, denominator) * scale
    return rate if digits is None else round_half_even(rate, digits)


def per_100k(count: Column | str, population_col: str) -> Column:
    """Return the unrounded rate per 100,000 residents, or null if the population is not positive."""
    return when(col(population_col) > 0, rate_per(count, population_col, PER_100K))


def mean_of_rounded(value: Column, digits: int) -> Column:
    """Aggregate values with ``digits`` decimals into their exact mean, rounded half to even at the same precision.

    Values are scaled to integers before summing, so the result is independent of row order.
    """
    scale = float(10**digits)
    return rint(avg(rint(value * scale))) / scale


def format_tenths(value: Column) -> Column:
    """Format a two-decimal value to one decimal by rounding its binary value: 1.25 gives ``1.2``, 1.85 gives ``1.9``.

    Java's formatter instead rounds the decimal representation half up.
    """
    magnitude = F.abs(value)
    hundredths = rint(magnitude * 100)
    # Splitting 100 into 64 + 32 + 4 keeps each step exact, so the sign of the representation error is preserved.
    residual = magnitude * 64 - hundredths + magnitude * 32 + magnitude * 4
    tenths = rint((hundredths + signum(residual) / 2) / 10)
    return format_string("%.1f", signum(value) * tenths / 10)
