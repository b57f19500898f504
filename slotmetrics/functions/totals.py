"""Aggregations over parsed metrics. They use exact decimals, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, try_sum, when

from slotmetrics.functions.numbers import divide_half_even, from_hundredths
from slotmetrics.functions.reuse import built_once
from slotmetrics.schemas import COUNT_METRICS

TOTAL = "decimal(38,6)"


def total(value: Column) -> Column:
    """Sum the values, treating nulls as 0. Return null on overflow."""
    return try_sum(coalesce(value, lit(0)))


def truncated_sum(value: Column) -> Column:
    """Sum the values, then truncate to an integer, so that 10.6 and 10.6 give 21."""
    return total(value).try_cast("bigint")


def sum_subtotals(subtotal: Column) -> Column:
    """Sum subtotals. A null (overflowed) subtotal makes the result null instead of being skipped."""
    return when(F.count(subtotal) == F.count("*"), try_sum(subtotal))


def mean_percent(percent: Column) -> Column:
    """Return the unweighted mean formatted like ``40.12%``, rounded half-even, or ``nan%`` if there are no values."""
    return percent_from_sum(F.sum(percent), F.count(percent))


def percent_from_sum(percent_sum: Column, count: Column) -> Column:
    """Compute :func:`mean_percent` from a pre-aggregated sum and count."""
    hundredths = divide_half_even(
        percent_sum.cast("decimal(28,6)") * 100, greatest(count, lit(1))
    )
    return concat(
        coalesce(from_hundredths(hundredths).cast("string"), lit("nan")), lit("%")
    )


@built_once
def metric_totals() -> tuple[Column, ...]:
    """Return the sum expressions for requests, impressions, clicks and revenue."""
    return *(truncated_sum(col(name)).alias(name) for name in COUNT_METRICS), total(
        col("revenue")
    ).alias("revenue")


@built_once
def report_totals() -> tuple[Column, ...]:
    """Return the five aggregate expressions of a subtotal row, in report column order."""
    requests, *other_totals = metric_totals()
    return requests, mean_percent(col("rate")).alias("rate"), *other_totals
