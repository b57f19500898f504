"""The daily report and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.analytics.accounts import outbox
from slotmetrics.analytics.publishers import account_summaries
from slotmetrics.defaults import REPORT_DATE
from slotmetrics.labels import Labels
from slotmetrics.operators import report
from slotmetrics.operators.facts import filter_trailing_days
from slotmetrics.operators.settings import resolve_slot_lists
from slotmetrics.sources.exports import export_report
from slotmetrics.sources.inputs import read_facts, read_rules, read_table
from slotmetrics.sources.storage import materialize
from slotmetrics.warehouse.layout import Warehouse, with_account_bucket


def daily_publisher_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate requests, mean rate, impressions, clicks and revenue by day and publisher over a 30-day lookback."""
    return report.publisher_summary(
        filter_trailing_days(read_facts(spark, data_dir), as_of),
        read_rules(spark, data_dir),
    )


def daily_report_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    labels: Labels = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export the facts in the trailing window in arrival order, with a subtotal per day and publisher."""
    facts_df = filter_trailing_days(read_facts(spark, data_dir), as_of)
    rules = read_rules(spark, data_dir, labels)
    detail_df = report.build_full_report(
        facts_df, rules, materialize(report.subtotal_rows(facts_df, rules, labels))
    )
    export_report(
        Warehouse(spark, warehouse).path("report_detail"),
        detail=detail_df,
        labels=labels,
    )
    return detail_df


def daily_report_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    labels: Labels = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export only the subtotal rows, in the same order as the detail report."""
    facts_df = filter_trailing_days(read_facts(spark, data_dir), as_of)
    rules = read_rules(spark, data_dir, labels)
    summary_df = report.summary_rows(report.subtotal_rows(facts_df, rules, labels))
    export_report(
        Warehouse(spark, warehouse).path("report_summary"),
        summary=summary_df,
        labels=labels,
    )
    return summary_df


def report_column_widths(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    labels: Labels = None,
) -> DataFrame:
    """Compute the spreadsheet column widths for both report outputs."""
    facts_df = filter_trailing_days(read_facts(spark, data_dir), as_of)
    rules = read_rules(spark, data_dir, labels)
    return report.column_widths(facts_df, rules, labels)


def account_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Write each account's trailing subtotals for its own slots, bucketed by account for single-account lookups."""
    slots_df = read_table(spark, data_dir, "slots")
    summaries_df = account_summaries(
        read_facts(spark, data_dir), slots_df, read_rules(spark, data_dir), as_of
    )
    table = Warehouse(spark, warehouse).account_reports
    table.overwrite(with_account_bucket(summaries_df))
    return table.read().drop("bucket")


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Prepare the daily emails: write each account's subtotals for its current slot list, and the recipients."""
    store = Warehouse(spark, warehouse)
    posts_df = read_table(spark, data_dir, "setting_posts")
    slots_df = resolve_slot_lists(posts_df, read_table(spark, data_dir, "slots"))
    summaries_df = account_summaries(
        read_facts(spark, data_dir), slots_df, read_rules(spark, data_dir), as_of
    )
    store.attachments.overwrite(with_account_bucket(summaries_df))
    return store.publish("outbox", outbox(store.attachments.read(), posts_df))
