"""Streaming jobs that process all available input files, then stop and return the target table.

When rerun with the same ``warehouse``, each job reads only new files. ``files_per_batch`` splits a backlog
into smaller micro-batches. To run a query continuously, start it from :mod:`slotmetrics.streaming`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotmetrics.defaults import LOAD_DATE
from slotmetrics.functions.bodies import FieldMapping
from slotmetrics.labels import Labels
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.schemas import METRICS, REPORT_COLUMNS
from slotmetrics.sources.inputs import read_facts, read_rules, stream_table
from slotmetrics.streaming import facts, health, runs, settings
from slotmetrics.warehouse.layout import Warehouse
from slotmetrics.warehouse.loading import create_fact_table_if_missing
from slotmetrics.warehouse.upkeep import publish_report, refresh_daily_summary


def stream_ingest_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: FieldMapping = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert incoming responses into the fact table. Each micro-batch rewrites only the buckets with changed slots."""
    store = Warehouse(spark, warehouse, buckets)
    _catch_up_facts(store, data_dir, fields, files_per_batch)
    return store.facts.read().select(*REPORT_COLUMNS)


def stream_restated_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: FieldMapping = None,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the stored subtotals as late-arriving corrections stream into the fact table."""
    store = Warehouse(spark, warehouse)
    rules = read_rules(spark, data_dir)
    _catch_up_facts(store, data_dir, fields, files_per_batch, rules)
    # Other jobs may have changed the facts even if no new responses have landed.
    refresh_daily_summary(store, rules)
    return store.summary.read().select(
        "day", "publisher", col("fact_count").alias("slot_count"), *METRICS
    )


def stream_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    labels: Labels = None,
    fields: FieldMapping = None,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load only the responses that landed since the last call, then export the report. Returns the summary."""
    store = Warehouse(spark, warehouse)
    _catch_up_facts(store, data_dir, fields, files_per_batch)
    return publish_report(
        store, read_rules(spark, data_dir, labels), as_of, labels
    ).summary


def stream_appended_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain running report subtotals over an append-only fact table."""
    store = Warehouse(spark, warehouse)
    facts_stream = stream_table(spark, data_dir, "slot_facts", files_per_batch)
    facts.start_subtotals_stream(
        facts_stream, store, read_rules(spark, data_dir)
    ).awaitTermination()
    return store.running_summary.read().select(
        "day", "publisher", "fact_count", *METRICS
    )


def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Count incoming responses by hour and outcome."""
    store = Warehouse(spark, warehouse)
    health.start_health_stream(
        stream_table(spark, data_dir, "responses", files_per_batch), store
    ).awaitTermination()
    return store.response_health.read().drop("run_date")


def stream_login_state(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Track which accounts need to reauthenticate."""
    store = Warehouse(spark, warehouse)
    health.start_login_status_stream(
        stream_table(spark, data_dir, "responses", files_per_batch), store
    ).awaitTermination()
    return store.login_state.read().drop("batch_id", "bucket")


def stream_recent_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain a history of each account's last ten runs."""
    store = Warehouse(spark, warehouse)
    runs.start_run_history_stream(
        stream_table(spark, data_dir, "run_log", files_per_batch), store
    ).awaitTermination()
    return runs.read_run_history(store)


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Sessionize each account's runs to distinguish manual backfills from isolated scheduled runs."""
    store = Warehouse(spark, warehouse)
    runs.start_sessions_stream(
        stream_table(spark, data_dir, "run_log", files_per_batch), store
    ).awaitTermination()
    return runs.read_sessions(store)


def stream_current_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain a table of each account's current settings, and quarantine rejected posts."""
    store = Warehouse(spark, warehouse)
    posts_stream = stream_table(spark, data_dir, "setting_posts", files_per_batch)
    settings.start_rejected_posts_stream(posts_stream, store).awaitTermination()
    settings.start_settings_stream(posts_stream, store).awaitTermination()
    return store.settings.read().drop("batch_id", "bucket")


def _catch_up_facts(
    store: Warehouse,
    data_dir: str,
    fields: FieldMapping,
    files_per_batch: int | None,
    rules: PublisherRules | None = None,
) -> None:
    seed_df = read_facts(store.spark, data_dir)
    responses_stream = stream_table(store.spark, data_dir, "responses", files_per_batch)
    facts.start_response_ingest_stream(
        responses_stream, store, rules, fields=fields, seed=seed_df
    ).awaitTermination()
    # If no files have landed yet, no micro-batch has run to create the table.
    create_fact_table_if_missing(store, seed_df)
