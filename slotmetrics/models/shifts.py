"""Detection of sustained level shifts (change points) in slot traffic."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    size,
    struct,
    transform,
    when,
)

from slotmetrics.functions.arrays import array_mean, array_median
from slotmetrics.functions.numbers import clip, safe_divide
from slotmetrics.functions.windows import calendar_day_window, slot_window
from slotmetrics.operators.facts import current_typed_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.sources.storage import materialize

# A day's market effect is the mean deviation of slots from their own medians, each clipped to this magnitude.
MAX_DEVIATION = 0.5
# The market effect is unreliable with few slots, so it is shrunk by adding this many pseudo-slots with zero deviation.
MARKET_PRIOR = 10
# A step is treated as part of a trend if the level moves on by more than this fraction of it in the outer windows.
MAX_DRIFT = 0.5
# Minimum ratio of a step to the mean absolute deviation of the surrounding days from their levels.
MIN_SIGNAL_TO_NOISE = 4.0
MIN_NOISE = 0.001


def detect_level_shifts(
    facts: DataFrame, span_days: int = 7, min_factor: float = 1.5
) -> DataFrame:
    """Return the days on which a slot's requests made a sustained step up or down by ``min_factor`` or more.

    A step is the difference between the median of the ``span_days`` reported days starting on a day and the
    median of those before it, after removing market-wide effects. Medians are robust to short incidents, but
    show the same step on several neighbouring days, so only the day on which the two levels fit best is
    reported. The step must also be large relative to the slot's noise and not be part of a longer trend.
    """
    step = col("level_after") - col("level_before")
    has_full_windows = size("before") + size("after") == 2 * span_days
    candidates = (
        _with_adjacent_windows(_market_adjusted_log_requests(facts), span_days)
        .filter(has_full_windows & (F.abs(step) >= math.log(min_factor)))
        .withColumn(
            "noise",
            greatest(
                (
                    _clipped_mean_abs_error("before", step)
                    + _clipped_mean_abs_error("after", step)
                )
                / 2,
                lit(MIN_NOISE),
            ),
        )
        .withColumn(
            "best_day",
            F.min(struct("noise", "day"))
            .over(calendar_day_window(1 - span_days, span_days - 1))
            .day,
        )
    )

    first_level = coalesce(array_median(col("earlier")), element_at("before", 1))
    last_level = coalesce(array_median(col("later")), element_at("after", -1))
    drift = safe_divide(last_level - first_level, step) - 1
    signal_to_noise = F.abs(step) / col("noise")
    is_shift = (
        (col("day") == col("best_day"))
        & (drift <= MAX_DRIFT)
        & (signal_to_noise >= MIN_SIGNAL_TO_NOISE)
    )
    return candidates.filter(is_shift).select(
        "pid",
        "day",
        when(step > 0, "up").otherwise("down").alias("direction"),
        exp("level_before").alias("requests_before"),
        exp("level_after").alias("requests_after"),
        exp(step).alias("factor"),
        signal_to_noise.alias("clarity"),
    )


def _market_adjusted_log_requests(facts: DataFrame) -> DataFrame:
    """Return ``value`` per slot and day: log requests minus that day's leave-one-out market effect."""
    log_requests = materialize(
        current_typed_facts(facts, "requests")
        .filter(col("requests") > 0)
        .select("pid", "day", log("requests").alias("value"))
        .withColumn(
            "departure", col("value") - median("value").over(Window.partitionBy("pid"))
        )
        .withColumn("departure", clip(col("departure"), -MAX_DEVIATION, MAX_DEVIATION))
    )
    market_totals = log_requests.groupBy("day").agg(
        F.sum("departure").alias("departures"), count("*").alias("slots")
    )
    market_effect = (col("departures") - col("departure")) / (
        col("slots") - 1 + MARKET_PRIOR
    )
    adjusted_value = (col("value") - market_effect).alias("value")
    return join_lookup(log_requests, market_totals, ["day"]).select(
        "pid", "day", adjusted_value
    )


def _with_adjacent_windows(df: DataFrame, span_days: int) -> DataFrame:
    """Add the values of the two windows before each day and the two from it onward, and the inner windows' medians."""

    def collect_window(offset: int) -> Column:
        start = offset * span_days
        return collect_list("value").over(
            slot_window().rowsBetween(start, start + span_days - 1)
        )

    windowed_df = df.withColumns(
        {
            "earlier": collect_window(-2),
            "before": collect_window(-1),
            "after": collect_window(0),
            "later": collect_window(1),
        }
    )
    return windowed_df.withColumns(
        {f"level_{side}": array_median(col(side)) for side in ("before", "after")}
    )


def _clipped_mean_abs_error(side: str, step: Column) -> Column:
    """Return the mean absolute deviation of a window's values from its median, clipping each at the step size."""
    return array_mean(
        transform(
            side, lambda value: least(F.abs(value - col(f"level_{side}")), F.abs(step))
        )
    )
