"""Date formats found in free text: match a date, parse it, and render another date in the same format."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import day, lit, printf, try_to_date, when, year

from slotmetrics.functions.arrays import let

_MONTHS = "January February March April May June July August September October November December".split()
_NAME = f"(?:{'|'.join(_MONTHS)})"
_SHORT_NAME = f"(?:{'|'.join(month[:3] for month in _MONTHS)})"
_YEAR = r"(?:19|20)\d\d"


class _DateFormat(NamedTuple):
    """A regex, a Spark datetime pattern for parsing, and a printf format taking year, month, day and month name."""

    pattern: str
    reading: str
    writing: str


# Order matters: the first matching format is used.
_DATE_FORMATS = (
    _DateFormat(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd", "%1$d-%2$02d-%3$02d"),
    _DateFormat(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd", "%1$d/%2$02d/%3$02d"),
    _DateFormat(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy", "%2$02d/%3$02d/%1$d"),
    _DateFormat(rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy", "%2$d/%3$d/%1$d"),
    _DateFormat(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy", "%3$02d.%2$02d.%1$d"),
    _DateFormat(rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy", "%3$d.%2$d.%1$d"),
    _DateFormat(rf"\d\d-\d\d-{_YEAR}", "dd-MM-yyyy", "%3$02d-%2$02d-%1$d"),
    _DateFormat(rf"\d\d-{_SHORT_NAME}-{_YEAR}", "dd-MMM-yyyy", "%3$02d-%4$.3s-%1$d"),
    _DateFormat(rf"\d\d? {_NAME} {_YEAR}", "d MMMM yyyy", "%3$d %4$s %1$d"),
    _DateFormat(rf"\d\d? {_SHORT_NAME} {_YEAR}", "d MMM yyyy", "%3$d %4$.3s %1$d"),
    _DateFormat(rf"{_NAME} \d\d?, {_YEAR}", "MMMM d, yyyy", "%4$s %3$d, %1$d"),
    _DateFormat(rf"{_SHORT_NAME} \d\d?, {_YEAR}", "MMM d, yyyy", "%4$.3s %3$d, %1$d"),
)
_DAY_FIRST_FORMATS = (
    _DateFormat(rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy", "%3$02d/%2$02d/%1$d"),
    _DateFormat(rf"\d\d?/\d\d?/{_YEAR}", "d/M/yyyy", "%3$d/%2$d/%1$d"),
)

DATE_PATTERN = "|".join(fmt.pattern for fmt in _DATE_FORMATS)


def parse_date(value: Column, day_first: bool) -> Column:
    """Parse a string matching ``DATE_PATTERN``, returning null if it is not a valid calendar date."""
    return _dispatch_by_format(
        value, day_first, lambda fmt: try_to_date(value, fmt.reading)
    )


def format_date_like(date: Column, example: Column, day_first: bool) -> Column:
    """Render ``date`` in the format of ``example``. Unlike ``date_format``, this ignores the session time zone."""
    printf_format = _dispatch_by_format(
        example, day_first, lambda fmt: lit(fmt.writing)
    )

    def render(date: Column) -> Column:
        return printf(
            printf_format,
            year(date),
            F.month(date),
            day(date),
            lit(_MONTHS)[F.month(date) - 1],
        )

    return let(date, render)


def _dispatch_by_format(
    value: Column, day_first: bool, build_expr: Callable[[_DateFormat], Column]
) -> Column:
    case_expr = when(value.isNull(), None)
    for fmt in _DAY_FIRST_FORMATS + _DATE_FORMATS if day_first else _DATE_FORMATS:
        case_expr = case_expr.when(value.rlike(rf"\A{fmt.pattern}\z"), build_expr(fmt))
    return case_expr
