"""Streaming queries that monitor upstream service health and account login status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from slotmetrics.functions.dates import to_interval, hour_start
from slotmetrics.operators.responses import (
    decode_responses,
    is_readable,
    is_login_expired,
    deduplicate_responses,
)
from slotmetrics.schemas import RESPONSE_KEY
from slotmetrics.sources.inputs import repartition_small_scan
from slotmetrics.sources.storage import materialize
from slotmetrics.sources.tables import COMPACTION_FOLDER_THRESHOLD
from slotmetrics.streaming.runner import (
    is_batch_applied,
    start_query,
    make_account_upsert_handler,
)
from slotmetrics.warehouse.layout import Warehouse

LATENESS_THRESHOLD = timedelta(minutes=15)


def start_health_stream(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count responses by run hour and outcome.

    A narrow table stores each response's outcome, so duplicates are counted once however late they arrive.
    Each batch counts only previously unseen responses and adds those counts to the stored totals.
    """
    outcomes_table = warehouse.response_outcomes
    health_table = warehouse.response_health

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(health_table, batch_id):
            return
        outcomes_df = materialize(_response_outcomes(repartition_small_scan(batch_df)))
        outcomes_table.append_new(
            outcomes_df.withColumn("batch_id", lit(batch_id)), RESPONSE_KEY
        )
        new_outcomes_df = outcomes_table.read(
            outcomes_table.partitions_of(outcomes_df)
        ).filter(col("batch_id") == batch_id)
        health_table.merge(
            materialize(_hourly_counts(new_outcomes_df)),
            _merge_counts,
            batch_id=batch_id,
        )
        outcomes_table.compact(COMPACTION_FOLDER_THRESHOLD)

    return start_query(responses, warehouse, "response_health", process_batch, interval)


def _response_outcomes(responses: DataFrame) -> DataFrame:
    return deduplicate_responses(decode_responses(responses)).select(
        *RESPONSE_KEY,
        hour_start(col("started")).alias("hour_start"),
        "status",
        "item_count",
        (col("landed_at") > col("started") + to_interval(LATENESS_THRESHOLD)).alias(
            "is_late"
        ),
        col("started").cast("date").alias("run_date"),
    )


def _hourly_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("run_date", "hour_start", "status").agg(
        count("*").alias("response_count"),
        F.sum("item_count").alias("item_count"),
        count_if("is_late").alias("late_count"),
    )


def _merge_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("response_count", "item_count", "late_count")
    )
    return (
        stored.unionByName(added)
        .groupBy("run_date", "hour_start", "status")
        .agg(*sum_exprs)
    )


def start_login_status_stream(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track whether each account's latest readable response reports an expired login.

    All aggregates are maxima, so duplicates do not affect the result.
    """
    login_status_df = (
        decode_responses(responses)
        .filter(is_readable())
        .groupBy("account_id")
        .agg(
            max_by(is_login_expired(), struct(*RESPONSE_KEY)).alias("needs_login"),
            F.max("run_id").alias("last_run_id"),
            F.max(when(is_login_expired(), col("started"))).alias("last_refused"),
            F.max(when(~is_login_expired(), col("started"))).alias("last_served"),
        )
    )
    return start_query(
        login_status_df,
        warehouse,
        "login_state",
        make_account_upsert_handler(warehouse.login_state),
        interval,
        "update",
    )
