"""Streaming queries that maintain per-account run history and run sessions as runs finish."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    flatten,
    floor,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from slotmetrics import defaults
from slotmetrics.functions.dates import format_timestamp, to_interval, second_of_day
from slotmetrics.operators.runs import OK, get_latest_runs
from slotmetrics.sources.storage import materialize
from slotmetrics.streaming.runner import is_batch_applied, start_query
from slotmetrics.warehouse.layout import Warehouse, with_account_bucket

SESSION_GAP = timedelta(minutes=15)


def start_run_history_stream(
    runs: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each account's run count and most recent runs. Each batch is pre-aggregated before it is merged."""
    table = warehouse.run_boards

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        updates_df = materialize(
            with_account_bucket(_aggregate_run_history(batch_df)).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        table.merge(updates_df, _merge_run_history, batch_id=batch_id)

    return start_query(runs, warehouse, "run_boards", process_batch, interval)


def _aggregate_run_history(runs: DataFrame) -> DataFrame:
    counts_df = runs.groupBy("account_id").agg(count("*").alias("total_runs"))
    recent_runs = collect_list(struct("seq", "started", "status")).alias("board")
    return counts_df.join(
        get_latest_runs(runs).groupBy("account_id").agg(recent_runs), "account_id"
    )


def _merge_run_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    runs_newest_first = sort_array(flatten(collect_list("board")), asc=False)
    combined_df = stored.unionByName(changes)
    return combined_df.groupBy("bucket", "account_id").agg(
        F.sum("total_runs").alias("total_runs"),
        F.slice(runs_newest_first, 1, defaults.RECENT_RUNS).alias("board"),
        F.max("batch_id").alias("batch_id"),
    )


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per account summarizing its stored run history."""
    latest_run = element_at("board", 1)
    oldest_run = element_at("board", -1)
    return warehouse.run_boards.read().select(
        "account_id",
        "total_runs",
        size("board").alias("board_runs"),
        size(array_remove("board.status", OK)).alias("board_failures"),
        oldest_run.seq.alias("oldest_seq"),
        latest_run.status.alias("last_status"),
        format_timestamp(latest_run.started).alias("last_time"),
    )


def start_sessions_stream(
    runs: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each account's runs. Sessions are partitioned by date, so a late run rewrites only its own partition.

    Runs in the same 15-minute window always belong to the same session. Pre-aggregating by window leaves at
    most 96 rows per account and date, regardless of the number of runs.
    """
    table = warehouse.run_sessions
    single_run_sessions_df = runs.select(
        "account_id",
        col("started").cast("date").alias("run_date"),
        floor(second_of_day(col("started")) / SESSION_GAP.total_seconds()).alias(
            "quarter"
        ),
        col("started").alias("first_started"),
        col("started").alias("last_started"),
        lit(1).alias("run_count"),
        (col("status") != OK).cast("int").alias("failed_count"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        partial_sessions_df = materialize(
            _aggregate_sessions(batch_df, ["account_id", "run_date", "quarter"]).drop(
                "quarter"
            )
        )
        table.merge(partial_sessions_df, _merge_sessions, batch_id=batch_id)

    return start_query(
        single_run_sessions_df, warehouse, "run_sessions", process_batch, interval
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the stored sessions, merging those that span midnight."""
    return _merge_overlapping_sessions(warehouse.run_sessions.read(), ["account_id"])


def _merge_sessions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return _merge_overlapping_sessions(
        stored.unionByName(changes), ["account_id", "run_date"]
    )


def _merge_overlapping_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_started", "last_started")
    session_expiry = F.max("last_started").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + to_interval(SESSION_GAP)
    flagged_df = sessions.withColumn(
        "after_pause", col("first_started") > session_expiry
    )
    return _aggregate_sessions(
        flagged_df.withColumn("burst", count_if("after_pause").over(window)),
        [*keys, "burst"],
    ).drop("burst")


def _aggregate_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sessions.groupBy(*keys).agg(
        F.min("first_started").alias("first_started"),
        F.max("last_started").alias("last_started"),
        F.sum("run_count").alias("run_count"),
        F.sum("failed_count").alias("failed_count"),
    )
