"""Publisher and slot totals, rankings and histories, computed from the current facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.analytics import publishers, slots
from slotmetrics.defaults import REPORT_DATE
from slotmetrics.functions.dates import quarter_start
from slotmetrics.sources.inputs import read_facts, read_rules
from slotmetrics.warehouse.layout import Warehouse


def monthly_publisher_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settlement totals by month and publisher, with subtotals for each and a grand total."""
    return publishers.monthly_rollup(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )


def publisher_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly fill, click and yield ratios per publisher, plus unweighted and click-weighted hand-off rates."""
    return publishers.weekly_efficiency(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )


def trailing_publisher_totals(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each publisher's trailing totals for every report date in the quarter to date."""
    facts_df = read_facts(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return publishers.trailing_totals(facts_df, rules, quarter_start(as_of), as_of)


def publisher_week_change(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each publisher's week-over-week revenue change by new, churned and retained slots.

    Covers the complete weeks in the quarter to date.
    """
    facts_df = read_facts(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return publishers.week_changes(facts_df, rules, quarter_start(as_of), as_of)


def top_slots(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` slots by revenue for each publisher and day."""
    return publishers.best_earners(
        read_facts(spark, data_dir), read_rules(spark, data_dir), count
    )


def member_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by the member and site parsed from each slot id, showing inconsistent names within a site."""
    return publishers.site_totals(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank all slots by trailing revenue to show how concentrated revenue is in the top slots."""
    return slots.concentration(read_facts(spark, data_dir), as_of)


def slot_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's rolling seven-day revenue and its change from the same weekday a week earlier."""
    return slots.rolling_week(read_facts(spark, data_dir))


def slot_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a slot's revenue halved or doubled relative to its recent baseline."""
    return slots.revenue_alerts(read_facts(spark, data_dir))


def slot_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's spans of consecutive reported days, showing when it started, paused and stopped."""
    return slots.activity_spans(read_facts(spark, data_dir))


def slot_name_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write each slot's name and publisher history, with a validity period for each version (SCD Type 2)."""
    history_df = slots.name_history(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )
    return Warehouse(spark, warehouse).publish("slot_history", history_df)


def slot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link placements across renames and reissued ids so that each has one continuous history."""
    return slots.lineages(read_facts(spark, data_dir))
