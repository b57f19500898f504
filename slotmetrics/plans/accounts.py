"""Jobs for account settings, run status and browser client data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotmetrics.defaults import LOAD_DATE, RECENT_RUNS, RECIPIENTS, ALLOWED_SITES
from slotmetrics.operators import clients, runs, settings
from slotmetrics.sources.inputs import read_table


def current_slot_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot list that each account's next run will use."""
    return settings.resolve_slot_lists(
        read_table(spark, data_dir, "setting_posts"),
        read_table(spark, data_dir, "slots"),
    )


def current_recipients(
    spark: SparkSession,
    data_dir: str,
    *,
    default_recipients: Sequence[str] = RECIPIENTS
) -> DataFrame:
    """Return each account's report recipients."""
    return settings.resolve_recipient_lists(
        read_table(spark, data_dir, "setting_posts"), default_recipients
    )


def current_lookback(
    spark: SparkSession, data_dir: str, *, as_of: date = LOAD_DATE
) -> DataFrame:
    """Return each account's lookback and the date its next run will request."""
    return settings.resolve_lookbacks(
        read_table(spark, data_dir, "setting_posts"), as_of
    )


def refused_setting_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected settings posts with their rejection reasons."""
    return settings.refused_posts(read_table(spark, data_dir, "setting_posts"))


def slot_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's default slot list as text for the settings form."""
    return settings.format_slot_lists(read_table(spark, data_dir, "slots"))


def recent_runs(
    spark: SparkSession, data_dir: str, *, count: int = RECENT_RUNS
) -> DataFrame:
    """Return each account's most recently finished runs, oldest first."""
    return runs.build_run_history(read_table(spark, data_dir, "run_log"), count)


def session_pair_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each client session's attributes as a cookie header string, ``name=value; name=value``."""
    return clients.build_cookie_strings(read_table(spark, data_dir, "session_pairs"))


def url_base_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each open tab's host and the base domain its session is stored under."""
    return clients.extract_tab_domains(read_table(spark, data_dir, "tab_urls"))


def first_matching_url(
    spark: SparkSession, data_dir: str, *, wanted: Sequence[str] = ALLOWED_SITES
) -> DataFrame:
    """Return the first URL in each tab list that contains one of the ``wanted`` sites."""
    return clients.first_url_match(read_table(spark, data_dir, "tab_urls"), wanted)
