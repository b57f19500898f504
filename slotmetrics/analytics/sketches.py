"""Approximate aggregates from bounded-size sketches, which can be merged without rescanning the facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from slotmetrics.analytics.publishers import current_by_publisher
from slotmetrics.functions.dates import format_month, week_start
from slotmetrics.operators.facts import filter_dated_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.report import SUBTOTAL_KEY
from slotmetrics.sources.storage import materialize

# 2^14 entries give both HyperLogLog and theta sketches a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2000


def daily_slot_sketches(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the slots for each day and publisher."""
    # Sketches ignore empty strings, but an empty pid still counts as a slot, so hash the pid first.
    sketch = hll_sketch_agg(xxhash64("pid"), SKETCH_SIZE_LOG2)
    return (
        rules.assign(filter_dated_facts(facts))
        .groupBy(*SUBTOTAL_KEY)
        .agg(sketch.alias("sketch"))
    )


def active_slots(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct slots per publisher by day, week and month, using only the daily sketches."""
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "month": trunc("day", "month"),
    }
    periods = explode(
        map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    )
    return (
        daily_sketches.select(
            periods.alias("grain", "period_start"), "publisher", "sketch"
        )
        .groupBy("grain", "period_start", "publisher")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_slots"))
    )


def slot_retention(facts: DataFrame) -> DataFrame:
    """Estimate how many of each week's slots are active in each later week by intersecting weekly theta sketches.

    This avoids a slot-level self-join. Only weeks are paired, and their number is bounded by the date range.
    """
    weekly_sketches = materialize(
        filter_dated_facts(facts)
        .groupBy(week_start(col("day")).alias("week"))
        .agg(theta_sketch_agg(xxhash64("pid"), SKETCH_SIZE_LOG2).alias("sketch"))
    )
    cohort_weeks = weekly_sketches.agg(collect_list("week").alias("weeks")).withColumn(
        "first_week", explode("weeks")
    )
    later_week = explode(F.filter("weeks", lambda week: week > col("first_week")))
    cohort_size = theta_sketch_estimate("first_sketch")
    retained_count = least(
        cohort_size,
        theta_sketch_estimate(theta_intersection("first_sketch", "later_sketch")),
    )
    return (
        cohort_weeks.select("first_week", later_week.alias("later_week"))
        .join(weekly_sketches.toDF("first_week", "first_sketch"), "first_week")
        .join(weekly_sketches.toDF("later_week", "later_sketch"), "later_week")
        .select(
            "first_week",
            "later_week",
            cohort_size.alias("first_slots"),
            retained_count.alias("kept_slots"),
        )
    )


def revenue_quantiles(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Estimate quantiles of daily slot revenue per month and publisher. Each quantile is an observed value."""
    group_cols = ["report_month", "publisher"]
    revenues = materialize(
        current_by_publisher(facts, rules, "revenue")
        .select(format_month(col("day")).alias("report_month"), "publisher", "revenue")
        .withColumn("rough", col("revenue").cast("double"))
    ).filter(col("revenue").isNotNull())
    estimates = percentile_approx("rough", list(QUANTILES.values()), QUANTILE_ACCURACY)

    # The sketch stores doubles, which lose precision on long decimals, so a second pass recovers the exact value.
    quantiles = [
        F.min(when(col("rough") == col("estimates")[index], col("revenue"))).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        join_lookup(
            revenues,
            revenues.groupBy(group_cols).agg(estimates.alias("estimates")),
            group_cols,
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("value_count"),
            F.min("revenue").alias("lowest"),
            *quantiles,
            F.max("revenue").alias("highest"),
        )
    )
