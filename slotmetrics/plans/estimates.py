"""Jobs for sketches, forecasts and other approximate or model-based results.

The predictive jobs hold out the last days before the as-of date and return actual values alongside
the predictions, so every run also serves as a backtest of its model.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.analytics import sketches
from slotmetrics.defaults import REPORT_DATE
from slotmetrics.models import (
    clicks,
    effects,
    forecast,
    imputation,
    naming,
    segments,
    shifts,
    stops,
)
from slotmetrics.operators.facts import report_start_date
from slotmetrics.sources.inputs import read_facts, read_rules
from slotmetrics.warehouse.layout import Warehouse


def approx_active_slots(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct active slots per publisher by day, week and month from stored daily sketches."""
    daily_sketches = sketches.daily_slot_sketches(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )
    return sketches.active_slots(
        Warehouse(spark, warehouse).publish("slot_sketches", daily_sketches)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily slot revenue per publisher and month."""
    return sketches.revenue_quantiles(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )


def approx_slot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each week's slots are still active in each later week."""
    return sketches.slot_retention(read_facts(spark, data_dir))


def slot_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each slot's baseline revenue, controlling for market-wide day effects."""
    return effects.fit_slot_and_day_effects(read_facts(spark, data_dir))


def slot_level_shifts(
    spark: SparkSession, data_dir: str, *, span_days: int = 7
) -> DataFrame:
    """Detect the days on which a slot's traffic had a sustained level shift."""
    return shifts.detect_level_shifts(read_facts(spark, data_dir), span_days=span_days)


def invalid_traffic_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_history_days: int = 7,
    min_peers: int = clicks.MIN_PEERS
) -> DataFrame:
    """Score click anomalies per slot and day against the slot's history and peers, for fraud detection."""
    return clicks.score_click_anomalies(
        read_facts(spark, data_dir), min_history_days, min_peers
    )


def slot_stop_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    held_back_days: int = 14
) -> DataFrame:
    """Estimate each active slot's churn risk: the probability that it stops reporting within two weeks."""
    return stops.estimate_churn_risk(
        read_facts(spark, data_dir), as_of - timedelta(held_back_days + 1)
    )


def slot_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    held_back_days: int = 7
) -> DataFrame:
    """Forecast each active slot's daily revenue for the week after the training cutoff."""
    return forecast.forecast_revenue(
        read_facts(spark, data_dir), as_of - timedelta(held_back_days + 1)
    )


def revenue_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    held_back_days: int = 7
) -> DataFrame:
    """Impute the invalid revenue values that subtotals skip, using the slot's other metrics and history."""
    return imputation.impute_revenue(
        read_facts(spark, data_dir), as_of - timedelta(held_back_days)
    )


def slot_segments(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Cluster slots into peer groups by how they convert requests into revenue."""
    return segments.segment_slots(read_facts(spark, data_dir), count)


def publisher_suggestion(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict a publisher for slots whose names match no keyword, training on the slots that do match."""
    return naming.suggest_publishers(
        read_facts(spark, data_dir),
        read_rules(spark, data_dir),
        report_start_date(as_of),
    )


def keyword_discovery(
    spark: SparkSession, data_dir: str, *, min_names: int = 2
) -> DataFrame:
    """Suggest new publisher keywords from the names of slots that match no rule."""
    return naming.discover_keywords(
        read_facts(spark, data_dir), read_rules(spark, data_dir), min_names
    )
