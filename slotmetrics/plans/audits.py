"""Read-only audit jobs for fetch runs, loads, settings and stored facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.analytics import accounts, gaps, loads, publishers, quality
from slotmetrics.defaults import REPORT_DATE
from slotmetrics.sources.inputs import (
    read_facts,
    read_responses,
    read_rules,
    read_table,
)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as a transport error, malformed, login expired, empty or OK."""
    return loads.response_statuses(read_responses(spark, data_dir))


def item_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the landed responses with the reason a load accepts or rejects it."""
    return loads.verdicts(read_responses(spark, data_dir))


def ingest_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that loading the landed responses would produce."""
    return loads.change_feed(
        read_responses(spark, data_dir), read_facts(spark, data_dir)
    )


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses and items per run to detect runs that report success but store nothing."""
    return loads.run_audit(read_responses(spark, data_dir))


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List upstream item fields by date and type to detect schema drift: added, dropped or retyped fields."""
    return loads.field_drift(read_responses(spark, data_dir))


def login_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when an account's login was expired and the requests affected."""
    return accounts.outages(read_responses(spark, data_dir))


def missed_runs(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the dates on which an account's scheduled fetch did not succeed before the report."""
    return accounts.missed_fetches(read_table(spark, data_dir, "run_log"), as_of)


def missing_day_requests(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return backfill requests for each listed slot's missing days that can still be fetched."""
    return gaps.missing_days(
        read_table(spark, data_dir, "slots"), read_facts(spark, data_dir), as_of
    )


def slot_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slots added or removed by each posted slot list."""
    return accounts.list_changes(
        read_table(spark, data_dir, "setting_posts"),
        read_table(spark, data_dir, "slots"),
    )


def run_lookback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's lookback with the setting in effect at its start, to detect lost settings."""
    posts = read_table(spark, data_dir, "setting_posts")
    return accounts.lookback_audit(read_table(spark, data_dir, "responses"), posts)


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that the report uses or silently skips, per stored date and metric."""
    return quality.quality_profile(read_facts(spark, data_dir))


def implausible_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts whose metrics fail sanity checks."""
    return quality.implausible(read_facts(spark, data_dir))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate fetches inflate each reported subtotal."""
    return quality.inflation(read_facts(spark, data_dir), read_rules(spark, data_dir))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's values as first reported with its current values."""
    return quality.corrections(read_facts(spark, data_dir), read_rules(spark, data_dir))


def publisher_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's matches, including those shadowed by earlier keywords."""
    return publishers.rule_audit(
        read_facts(spark, data_dir), read_rules(spark, data_dir)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, count: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of slots per subtotal for manual checks against the upstream service."""
    return quality.sample_subtotals(
        read_facts(spark, data_dir), read_rules(spark, data_dir), count, seed
    )
