"""Column expressions that find and replace text spans in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from slotmetrics.functions.arrays import let


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. The stride doubles on each pass, so it takes log n passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    return aggregate(
        sequence(lit(0), F.length(F.bin(size(values))) - 1), values, scan_step
    )


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each leftmost non-overlapping match.

    Offsets are zero-based and counted in code points. The pattern must not match the empty string. ``group`` narrows
    the span to a capture group, which must end where the match does.
    """

    def build_spans(values: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            regexp_extract_all(text, lit(pattern), 0),
            lambda gap, match: F.length(gap) + F.length(match),
        )
        end_offsets = prefix_scan(
            F.slice(segment_lengths, 1, size(values)), lambda acc, length: acc + length
        )
        return zip_with(
            values,
            end_offsets,
            lambda value, end: make_struct(
                value=value, start=end - F.length(value), end=end
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), group), build_spans)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    return array_join(segments, "")
