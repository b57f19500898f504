"""Daily revenue forecasts per slot. All model components are on the log1p(revenue) scale."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from slotmetrics.functions.arrays import array_median, constant_array
from slotmetrics.functions.numbers import clip
from slotmetrics.functions.windows import calendar_day_window
from slotmetrics.operators.facts import filter_day_range, current_typed_facts
from slotmetrics.sources.storage import materialize

# Larger deviations from the centered 7-day median are outliers rather than weekly seasonality, and are clipped.
MAX_SEASONAL_DEVIATION = 0.5
# Shrinks a slot's weekly seasonality toward the market's; equivalent to about one week of data.
SEASONALITY_PRIOR = 0.1
# Minimum R-squared and number of observed days required to extrapolate a trend.
MIN_TREND_FIT = 0.75
MIN_TREND_DAYS = 5
# Daily damping factor for an extrapolated trend.
TREND_DAMPING = 0.9


def forecast_revenue(
    facts: DataFrame, last_known_day: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast the days after ``last_known_day`` for each slot with revenue in the week ending on that day.

    The forecast is the slot's recent median level, plus market-wide weekly seasonality scaled by a per-slot strength,
    plus a damped trend if the last week shows a clear one. Later facts are used only to populate ``actual``.
    """
    history = materialize(
        _with_seasonal_deviations(
            _non_negative_revenue(filter_day_range(facts, last=last_known_day))
        )
    )
    weekday_effects = dict(history.groupBy(F.weekday("day")).avg("swing").collect())
    seasonality = constant_array(
        (weekday_effects.get(weekday, 0.0) for weekday in range(7)), "double"
    )[F.weekday("day")]

    damped_days = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, "ahead")) / (1 - TREND_DAMPING)
    )
    log_forecast = (
        col("level") + col("strength") * seasonality + col("trend") * damped_days
    )
    forecasts = (
        _fit_slot_models(history, seasonality, last_known_day)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("day", date_add(lit(last_known_day), "ahead"))
        .select("pid", "day", greatest(expm1(log_forecast), lit(0.0)).alias("forecast"))
    )
    actuals = _non_negative_revenue(
        filter_day_range(
            facts,
            last_known_day + timedelta(1),
            last_known_day + timedelta(horizon_days),
        )
    )
    return forecasts.join(
        actuals.withColumnRenamed("revenue", "actual"), ["pid", "day"], "left"
    )


def _non_negative_revenue(facts: DataFrame) -> DataFrame:
    return current_typed_facts(facts, "revenue").filter(col("revenue") >= 0)


def _with_seasonal_deviations(daily_revenue: DataFrame) -> DataFrame:
    """Return each day's log revenue (``value``) and clipped deviation from the centered 7-day median (``swing``)."""
    return (
        daily_revenue.withColumn("value", log1p("revenue"))
        .withColumn("nearby", collect_list("value").over(calendar_day_window(-3, 3)))
        .withColumn("swing", col("value") - array_median(col("nearby")))
        .select(
            "pid",
            "day",
            "value",
            clip(col("swing"), -MAX_SEASONAL_DEVIATION, MAX_SEASONAL_DEVIATION).alias(
                "swing"
            ),
        )
    )


def _fit_slot_models(
    history: DataFrame, seasonality: Column, last_known_day: date
) -> DataFrame:
    """Fit each active slot's seasonal ``strength`` on its full history, and ``level`` and ``trend`` on the last week."""

    def sum_with_prior(product: Column) -> Column:
        return F.sum(product).over(Window.partitionBy("pid")) + SEASONALITY_PRIOR

    deseasonalized = col("value") - col("strength") * seasonality
    day_offset = datediff("day", lit(last_known_day))
    has_trend = (count("*") >= MIN_TREND_DAYS) & (
        regr_r2(deseasonalized, day_offset) >= MIN_TREND_FIT
    )
    return (
        history.withColumn(
            "strength",
            sum_with_prior(seasonality * col("swing"))
            / sum_with_prior(seasonality * seasonality),
        )
        .filter(day_offset > -7)
        .groupBy("pid", "strength")
        .agg(
            when(has_trend, regr_intercept(deseasonalized, day_offset))
            .otherwise(median(deseasonalized))
            .alias("level"),
            when(has_trend, regr_slope(deseasonalized, day_offset))
            .otherwise(0.0)
            .alias("trend"),
        )
    )
