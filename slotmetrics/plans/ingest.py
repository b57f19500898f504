"""Entry points for fetching responses, loading them into the fact table, and publishing the report."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slotmetrics.analytics.gaps import gap_requests, unfilled_requests
from slotmetrics.defaults import BACKFILL_TIME, DAYS_BACK, FETCH_TIME, LOAD_DATE
from slotmetrics.functions.bodies import FieldMapping
from slotmetrics.functions.dates import lookback_date
from slotmetrics.labels import Labels
from slotmetrics.operators.facts import merge_facts, filter_trailing_days
from slotmetrics.operators.report import publisher_summary, restated_subtotals
from slotmetrics.operators.runs import plan_requests, run_statuses
from slotmetrics.operators.settings import get_due_slots, resolve_slot_lists
from slotmetrics.schemas import CYCLE_SOURCE, FACT_COLUMNS, LANDED_SOURCE
from slotmetrics.sources.inputs import (
    read_facts,
    read_responses,
    read_rules,
    read_table,
)
from slotmetrics.sources.upstream import Upstream, recorded_upstream
from slotmetrics.warehouse.commits import Commit, Snapshot
from slotmetrics.warehouse.fetching import fetch_reports
from slotmetrics.warehouse.layout import Warehouse
from slotmetrics.warehouse.ledger import register_responses
from slotmetrics.warehouse.loading import (
    process_responses,
    append_responses,
    load_responses,
    record_runs,
    create_fact_table_if_missing,
    upsert_items,
)
from slotmetrics.warehouse.upkeep import publish_report, read_trailing_days


def request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    at: time = FETCH_TIME,
) -> DataFrame:
    """Return the requests the daily cycle would send under the current settings, without sending them."""
    due_slots_df = get_due_slots(
        read_table(spark, data_dir, "setting_posts"),
        read_table(spark, data_dir, "slots"),
        as_of,
    )
    return plan_requests(due_slots_df, datetime.combine(as_of, at))


def daily_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    at: time = FETCH_TIME,
    days_back: int = DAYS_BACK,
    upstream: Upstream | None = None,
    waves: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Fetch one day of data for every slot on the default lists, and persist each response or transport error.

    If ``upstream`` is omitted, recorded responses are replayed. Repeating a call resumes the same fetch;
    pass a different ``at`` to refetch the same day.
    """
    request_day = lookback_date(as_of, days_back)
    due_slots_df = read_table(spark, data_dir, "slots").withColumn(
        "request_day", lit(request_day)
    )
    upstream = upstream or recorded_upstream(read_table(spark, data_dir, "responses"))
    store = Warehouse(spark, warehouse)
    responses_df = fetch_reports(
        store,
        due_slots_df,
        upstream,
        datetime.combine(as_of, at),
        f"default lists for {request_day}",
        waves,
    )
    return responses_df.select(
        "account_id", "slot_pos", "pid", "request_day", "payload", "body", "error"
    )


def daily_ingest_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert the landed responses into the fact table, keeping one row per day and slot.

    Responses processed by any earlier load are skipped before parsing. A response for an archived day
    updates the archive.
    """
    store = Warehouse(spark, warehouse)
    load_responses(
        store,
        read_responses(spark, data_dir),
        read_facts(spark, data_dir),
        fields=fields,
    )
    return store.facts.read().select(*FACT_COLUMNS)


def daily_ingest_append(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Append a fact for every valid item in the unprocessed responses, keeping all existing rows."""
    store = Warehouse(spark, warehouse)
    create_fact_table_if_missing(
        store, read_facts(spark, data_dir), one_row_per_key=False
    )
    append_responses(store, read_responses(spark, data_dir), fields)
    return store.facts.read().select(*FACT_COLUMNS)


def run_status(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Record each fetch run's start time and whether it failed with a transport error."""
    store = Warehouse(spark, warehouse)
    record_runs(store, read_table(spark, data_dir, "responses"))
    return (
        run_statuses(store.runs.read())
        .filter(col("source") == LANDED_SOURCE)
        .drop("source", "finished")
    )


def backfill_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    days_back: int = 15,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Reprocess the responses for one past day, and return the subtotal changes for the affected days."""
    responses_df = read_table(spark, data_dir, "responses").filter(
        col("request_day") == lookback_date(as_of, days_back)
    )
    store = Warehouse(spark, warehouse)
    seed_df = read_facts(spark, data_dir)
    with Commit(store) as commit:
        register_responses(commit, responses_df, LANDED_SOURCE)
        items_df = process_responses(commit, responses_df, fields=fields)
        upsert_items(commit, items_df, seed_df)

    affected_days = store.facts.partitions_of(items_df)
    before_df = commit.all_facts(affected_days)
    if commit.base.number == 0:
        before_df = merge_facts(
            before_df,
            seed_df.filter(
                col("ds").isin([day.replace("-", "") for day in affected_days])
            ),
        )
    elif commit.unfolded_days:
        before_df = merge_facts(before_df, before_df.limit(0))
    return restated_subtotals(
        before_df, Snapshot(store).all_facts(affected_days), read_rules(spark, data_dir)
    )


def backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    at: time = BACKFILL_TIME,
    upstream: Upstream | None = None,
    waves: int = 1,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Fetch and load every day in the lookback window for which a currently listed slot has no fact.

    Returns, per requested day, the number of requests sent and how many still have no matching fact.
    """
    store = Warehouse(spark, warehouse)
    seed_df = read_facts(spark, data_dir)
    existing_df = (
        read_trailing_days(store, as_of)
        if store.facts.exists()
        else filter_trailing_days(seed_df, as_of)
    )
    slots_df = resolve_slot_lists(
        read_table(spark, data_dir, "setting_posts"),
        read_table(spark, data_dir, "slots"),
    )
    requests_df = gap_requests(slots_df, existing_df, as_of)
    upstream = upstream or recorded_upstream(read_table(spark, data_dir, "responses"))
    responses_df = fetch_reports(
        store, requests_df, upstream, datetime.combine(as_of, at), "missing days", waves
    )
    load_responses(store, responses_df, seed_df, CYCLE_SOURCE, fields)
    return unfilled_requests(responses_df, read_trailing_days(store, as_of), as_of)


def manual_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    labels: Labels = None,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load all landed responses and export both report outputs, even if runs failed. Returns the summary."""
    store = Warehouse(spark, warehouse)
    load_responses(
        store,
        read_responses(spark, data_dir),
        read_facts(spark, data_dir),
        fields=fields,
    )
    return publish_report(
        store, read_rules(spark, data_dir, labels), as_of, labels
    ).summary


def daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    at: time = FETCH_TIME,
    upstream: Upstream | None = None,
    waves: int = 1,
    labels: Labels = None,
    fields: FieldMapping = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: fetch the configured slots, load the responses, record the runs and export the report.

    Returns the typed subtotals. Repeating a call resumes the cycle without resending requests whose responses
    have landed; pass a different ``at`` to run a second cycle on the same date.
    """
    store = Warehouse(spark, warehouse)
    rules = read_rules(spark, data_dir, labels)
    due_slots_df = get_due_slots(
        read_table(spark, data_dir, "setting_posts"),
        read_table(spark, data_dir, "slots"),
        as_of,
    )
    upstream = upstream or recorded_upstream(read_table(spark, data_dir, "responses"))
    responses_df = fetch_reports(
        store, due_slots_df, upstream, datetime.combine(as_of, at), "daily cycle", waves
    )
    load_responses(
        store, responses_df, read_facts(spark, data_dir), CYCLE_SOURCE, fields
    )
    publish_report(store, rules, as_of, labels)
    return publisher_summary(read_trailing_days(store, as_of), rules, "slot_count")
