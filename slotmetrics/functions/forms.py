"""Parsers for the text fields of the settings forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from slotmetrics import defaults

_WHITESPACE = r"\p{IsWhite_Space}"
# The lookbehind keeps matching linear-time on lines with long runs of interior whitespace.
_OUTER_WHITESPACE = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def remove_carriage_returns(text: Column) -> Column:
    """Remove all carriage returns from the text."""
    return replace(text, lit("\r"))


def split_slot_list(text: Column) -> Column:
    """Split a submitted slot list into lines, preserving blank, padded and duplicate entries in order."""
    return split(remove_carriage_returns(text), "\n")


def split_clean_lines(text: Column) -> Column:
    """Split text into lines, trim leading and trailing Unicode whitespace, and drop blank lines."""
    stripped = transform(
        split(text, "\n"), lambda line: regexp_replace(line, _OUTER_WHITESPACE, "")
    )
    return array_remove(stripped, "")


def is_address(text: Column) -> Column:
    """Check whether the text looks like an email address: it contains an ``@`` and a dot, in any position."""
    return text.contains("@") & text.contains(".")


def parse_recipients(text: Column) -> Column:
    """Parse a submitted recipient list into distinct email addresses (case-sensitive), in first-seen order."""
    return array_distinct(F.filter(split_clean_lines(text), is_address))


def parse_days_back(text: Column) -> Column:
    """Parse a submitted lookback. Return null unless it is all ASCII digits and within the supported range."""
    days = when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    return when(days.between(1, defaults.MAX_DAYS_BACK), days)
