"""Imputation of invalid revenue values."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    log,
    when,
)

from slotmetrics.functions.arrays import array_median
from slotmetrics.operators.facts import current_typed_facts
from slotmetrics.schemas import COUNT_METRICS, SUMMED_METRICS
from slotmetrics.sources.storage import materialize

# The click-based estimate is used unless it differs from the median of all estimates by more than this factor.
MAX_ESTIMATE_DIVERGENCE = 2.0

# Units that revenue can be priced by. Every fact covers one day, so "days" is the fallback when all counts are invalid.
_PRICE_UNITS = (*COUNT_METRICS, "days")


def impute_revenue(facts: DataFrame, first_test_day: date) -> DataFrame:
    """Estimate revenue where it is missing or invalid and, for validation, on all days from ``first_test_day`` onward.

    Each count metric yields an estimate at the slot's median unit price, or at the market price for a new
    slot. Clicks are the best predictor, so their estimate is used unless it is too far from the median
    estimate. Revenue from the test days is excluded from training.
    """
    current_df = materialize(current_typed_facts(facts, *SUMMED_METRICS)).withColumn(
        "days", lit(1)
    )
    is_test_day = col("day") >= first_test_day
    slot_prices = materialize(_median_log_prices(current_df.filter(~is_test_day)))
    market_prices = slot_prices.agg(
        *(avg(f"per_{unit}").alias(unit) for unit in _PRICE_UNITS)
    ).first()

    def estimate_from(unit: str) -> Column:
        return when(
            col(unit) >= 0,
            col(unit) * exp(coalesce(f"per_{unit}", lit(market_prices[unit]))),
        )

    by_clicks = col("by_clicks")
    consensus = col("consensus")
    valid_click_estimate = when(
        by_clicks.between(
            consensus / MAX_ESTIMATE_DIVERGENCE, consensus * MAX_ESTIMATE_DIVERGENCE
        ),
        by_clicks,
    )
    estimate = coalesce(valid_click_estimate, consensus, "by_days", lit(0.0))
    return (
        current_df.filter(col("revenue").isNull() | is_test_day)
        .join(slot_prices, "pid", "left")
        .withColumns({f"by_{unit}": estimate_from(unit) for unit in _PRICE_UNITS})
        .withColumn(
            "consensus",
            array_median(
                array_compact(array(*(f"by_{unit}" for unit in COUNT_METRICS)))
            ),
        )
        .select(
            "pid", "day", estimate.alias("estimate"), col("revenue").alias("actual")
        )
    )


def _median_log_prices(train_df: DataFrame) -> DataFrame:
    """Return each slot's median log revenue per unit. Non-positive values have no logarithm and are ignored."""
    medians = [
        array_median(collect_list(log("revenue") - log(unit))).alias(f"per_{unit}")
        for unit in _PRICE_UNITS
    ]
    return train_df.groupBy("pid").agg(*medians)
