"""Small helpers for array columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    explode,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
)


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build a numeric array literal, sent to the JVM as one string since ``lit`` makes one call per element."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that a downstream filter does not re-evaluate it.

    Predicate pushdown inlines a projected expression once per reference, but does not inline generator output.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def middle_pair(values: Column) -> tuple[Column, Column]:
    """Return the two middle elements of a sorted array: equal if its length is odd, null if it is empty."""
    return get(values, shiftright(size(values) - 1, 1)), get(
        values, shiftright(size(values), 1)
    )


def array_median(values: Column) -> Column:
    """Return the median of an array of doubles, or null if it is empty."""
    low, high = middle_pair(sort_array(values))
    return (low + high) / 2


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
