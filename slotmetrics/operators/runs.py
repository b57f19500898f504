"""Plan the requests for fetch runs and record each run's outcome."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from slotmetrics import defaults
from slotmetrics.functions.dates import format_timestamp
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import add_row_numbers, top_n_per_group
from slotmetrics.schemas import CYCLE_SOURCE, LANDED_SOURCE

OK = "ok"

# Fields the upstream service requires in every request, in addition to the day and slot.
REQUEST_CONSTANTS = {"type": "rtb", "mediaClick": "1", "mediaCost": "1", "mediaPV": "1"}

RUN_IDS_PER_SECOND = 10**9
RUN_KEY = ("source", "run_id", "run_date")


def plan_requests(due_slots: DataFrame, started: datetime) -> DataFrame:
    """Build one request with a JSON ``payload`` per due slot list entry, grouped into one run per account.

    A run id combines the start time with the account's rank, so ids increase over time
    without a persisted counter.
    """
    base_run_id = int(started.replace(tzinfo=UTC).timestamp()) * RUN_IDS_PER_SECOND
    accounts = add_row_numbers(
        due_slots.select("account_id").distinct(), ["account_id"]
    )
    runs = accounts.select("account_id", (col("pos") + base_run_id).alias("run_id"))
    constants = [lit(value).alias(name) for name, value in REQUEST_CONSTANTS.items()]
    return join_lookup(due_slots, runs, ["account_id"]).select(
        "run_id",
        "slot_pos",
        "account_id",
        lit(started.isoformat()).cast("timestamp_ntz").alias("started"),
        "request_day",
        "pid",
        to_json(
            struct(col("request_day").cast("string").alias("ds"), "pid", *constants)
        ).alias("payload"),
    )


def run_date() -> Column:
    """Return the start date of a response's run."""
    return col("started").cast("date").alias("run_date")


def with_bitmap_position(responses: DataFrame, source: str) -> DataFrame:
    """Add the remaining ``RUN_KEY`` columns and each response's bitmap position: index ``word`` and mask ``bits``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col("slot_pos").bitwiseAND(63)
    )
    position_cols = shiftright("slot_pos", 6).alias("word"), bit_mask.alias("bits")
    return responses.select(
        "*", lit(source).alias("source"), run_date(), *position_cols
    )


def build_run_records(
    responses: DataFrame, source: str = LANDED_SOURCE, stored: DataFrame | None = None
) -> DataFrame:
    """Build one record per run and date, merged with any ``stored`` records. ``has_grown`` flags new responses.

    Each record holds an ``answered`` bitmap of slot positions and the ``failure`` with the lowest position. Merging
    uses only bitwise OR, min and max, so it is order-independent and idempotent. Runs started by the warehouse use
    their supplied start time as the finish time, so records do not depend on the wall clock.
    """
    partial_records = with_bitmap_position(responses, source).select(
        *RUN_KEY,
        "word",
        "bits",
        lit(0).alias("known_bits"),
        "account_id",
        "started",
        col("started" if source == CYCLE_SOURCE else "landed_at").alias("finished"),
        col("slot_pos").alias("first_pos"),
        when(col("error").isNotNull(), struct("slot_pos", "error")).alias("failure"),
    )
    if stored is not None:
        words = stored.select("*", inline("answered")).withColumn(
            "known_bits", col("bits")
        )
        partial_records = partial_records.union(words.select(partial_records.columns))
    bounds_aggs = _run_bounds_aggregates()
    bitmap_aggs = (bit_or(name).alias(name) for name in ("bits", "known_bits"))
    words = partial_records.groupBy(*RUN_KEY, "word").agg(*bounds_aggs, *bitmap_aggs)
    records = words.groupBy(*RUN_KEY).agg(
        *bounds_aggs,
        F.sum(bit_count("bits")).alias("response_count"),
        sort_array(collect_list(struct("word", "bits"))).alias("answered"),
        bool_or(col("bits") != col("known_bits")).alias("has_grown"),
    )
    return _with_status(records)


def run_statuses(records: DataFrame) -> DataFrame:
    """Return one status row per run, merging the records of runs whose responses have different start dates."""
    runs = records.groupBy("source", "run_id").agg(
        *_run_bounds_aggregates(), F.sum("response_count").alias("response_count")
    )
    output_cols = "run_id", "account_id", "execution_time", "response_count", "status"
    return _with_status(runs).select(*output_cols, "source", "finished")


def _run_bounds_aggregates() -> tuple[Column, ...]:
    min_aggs = (F.min(name).alias(name) for name in ("started", "first_pos", "failure"))
    return (
        min_by("account_id", "first_pos").alias("account_id"),
        F.max("finished").alias("finished"),
        *min_aggs,
    )


def _with_status(records: DataFrame) -> DataFrame:
    """Add ``execution_time`` and ``status``. Only transport errors fail a run; response bodies never do."""
    status = coalesce(concat(lit("failed: "), "failure.error"), lit(OK))
    return records.withColumns(
        {"execution_time": format_timestamp(col("started")), "status": status}
    )


def get_latest_runs(run_log: DataFrame, count: int = defaults.RECENT_RUNS) -> DataFrame:
    """Return the ``count`` most recently finished runs for each account."""
    return top_n_per_group(run_log, ["account_id"], [desc("seq")], count).drop("place")


def build_run_history(
    run_log: DataFrame, count: int = defaults.RECENT_RUNS
) -> DataFrame:
    """Return each account's latest ``count`` runs, numbered from 0, oldest first."""
    ranked_runs = top_n_per_group(
        get_latest_runs(run_log, count), ["account_id"], ["seq"], count
    )
    execution_time = format_timestamp(col("started")).alias("execution_time")
    return ranked_runs.select(
        "account_id", (col("place") - 1).alias("pos"), "seq", execution_time, "status"
    )


def display_run_id() -> Column:
    """Return the run id for landed runs, or null for runs started by the warehouse, whose ids are internal."""
    return when(col("source") == LANDED_SOURCE, col("run_id"))


def build_recorded_run_history(
    records: DataFrame, count: int = defaults.RECENT_RUNS
) -> DataFrame:
    """Return each account's ``count`` most recently finished recorded runs, numbered from 0, oldest first.

    When finish times tie, runs started by the warehouse sort first.
    """
    sort_cols = ["finished", "source", "run_id"]
    latest_runs = top_n_per_group(
        run_statuses(records), ["account_id"], [desc(name) for name in sort_cols], count
    )
    return top_n_per_group(latest_runs, ["account_id"], sort_cols, count).select(
        "account_id",
        (col("place") - 1).alias("pos"),
        "source",
        display_run_id().alias("run_id"),
        "execution_time",
        "response_count",
        "status",
    )
