"""Parsing and formatting of metrics, which are transferred and stored as strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    floor,
    length,
    lit,
    ltrim,
    octet_length,
    replace,
    substring,
    try_divide,
    when,
)

from slotmetrics.functions.reuse import built_once

NUMBER_TYPE = "decimal(28,6)"
PERCENT_TYPE = "decimal(18,6)"

_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_UNSIGNED_PATTERN = rf"\A{_DIGITS}\z"
_NUMBER_PATTERN = rf"\A *+[+-]?{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"


def to_number_or_null(text: Column) -> Column:
    """Parse ``10.6``, ``.5``, ``+15`` or ``1e3`` to six decimal places. Return null if invalid or too large."""
    # A bare cast also accepts non-ASCII digits and leading or trailing control characters, and throws on extreme
    # exponents. Nearly all values have none of these and can skip the regex.
    is_ascii = octet_length(text) == length(text)
    is_simple = (
        is_ascii
        & (text > "!")
        & (substring(text, -1, 1) > "!")
        & ~text.contains("e")
        & ~text.contains("E")
    )
    magnitude = F.abs(text.try_cast("double"))
    safe_cast = when(magnitude < 1e-7, lit(0).cast(NUMBER_TYPE)).when(
        magnitude < 1e23, text.try_cast(NUMBER_TYPE)
    )
    return when(is_simple, text.try_cast(NUMBER_TYPE)).when(
        text.rlike(_NUMBER_PATTERN), safe_cast
    )


def parse_percent(text: Column) -> Column:
    """Parse ``71.34%`` as 71.34. Return null if the text lacks ``%`` or contains a sign, space or exponent."""
    digits = replace(text, lit("%"))
    return when(
        text.contains("%") & digits.rlike(_UNSIGNED_PATTERN),
        digits.try_cast(PERCENT_TYPE),
    )


@built_once
def parse_metric(name: str) -> Column:
    """Parse the metric column ``name``: as a percentage for ``rate``, otherwise as a number."""
    return parse_percent(col(name)) if name == "rate" else to_number_or_null(col(name))


def default_if_blank(text: Column, default: str = "0") -> Column:
    """Replace null and empty strings with ``default``. Whitespace-only strings are left unchanged."""
    return when(text != "", text).otherwise(default)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. High-precision decimals would keep only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative numbers and round the exact quotient to the nearest integer, with ties to even."""
    shifted = dividend * 2 + divisor
    half_up = call_function("div", shifted, divisor * 2)
    tie_rounded_to_odd = shifted % (divisor * 4) == divisor * 2
    return half_up - tie_rounded_to_odd.cast("int")


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal with two places."""
    return hundredths * lit(Decimal("0.01"))


def ratio_to_percent(ratio: Column) -> Column:
    """Format the ratio ``0.7134`` as ``71.34%``. Return null if it is not numeric.

    For consistency with stored rates, the output matches C's ``printf("%.2f", ratio * 100)``, which rounds
    the exact binary value half to even. JVM formatters round the shortest decimal representation instead
    and often differ, so the double is decomposed into exact integers here.
    """
    magnitude = (
        F.abs(when(to_number_or_null(ratio).isNotNull(), ratio.try_cast("double")))
        * 100
    )
    integer_part = floor(magnitude / 2**32).cast("decimal(15,0)") * 2**32 + floor(
        magnitude % 2**32
    )
    scaled_fraction = floor(magnitude % 1 * 2**60).cast("decimal(19,0)")
    percent = integer_part + from_hundredths(
        divide_half_even(scaled_fraction * 100, lit(2**60))
    )
    sign = when(ltrim(ratio).startswith("-"), "-").otherwise("")
    return concat(sign, percent.cast("string"), lit("%"))
