"""Streaming queries that load the fact table and incrementally maintain its subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotmetrics.functions.bodies import FieldMapping
from slotmetrics.operators.facts import filter_dated_facts
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.subtotals import add_sums, compute_partial_sums
from slotmetrics.sources.inputs import repartition_small_scan
from slotmetrics.sources.storage import materialize
from slotmetrics.streaming.runner import is_batch_applied, start_query
from slotmetrics.warehouse.layout import Warehouse
from slotmetrics.warehouse.ledger import get_checkpoint_name
from slotmetrics.warehouse.loading import load_responses
from slotmetrics.warehouse.upkeep import refresh_daily_summary


def start_response_ingest_stream(
    responses: DataFrame,
    warehouse: Warehouse,
    rules: PublisherRules | None = None,
    interval: str | None = None,
    fields: FieldMapping = None,
    seed: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest responses and record their runs as they arrive. With ``rules``, also refresh the changed days' subtotals.

    If the fact table does not exist yet, it is initialized from ``seed`` in the same write as the first batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_responses(warehouse, repartition_small_scan(batch_df), seed, fields=fields)
        if rules:
            refresh_daily_summary(warehouse, rules)

    return start_query(
        responses, warehouse, get_checkpoint_name(warehouse), process_batch, interval
    )


def start_subtotals_stream(
    facts: DataFrame,
    warehouse: Warehouse,
    rules: PublisherRules,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running subtotals over append-only facts. Each batch rewrites only the day partitions it affects."""
    table = warehouse.running_summary

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            sums_df = compute_partial_sums(filter_dated_facts(batch_df), rules)
            # Materialize only for a non-empty table, where merge also evaluates the batch to find its partitions.
            table.merge(
                materialize(sums_df) if table.partitions() else sums_df,
                add_sums,
                batch_id=batch_id,
            )

    # Spark cannot prune columns through foreachBatch, so drop unused ones here to avoid scanning them.
    return start_query(
        facts.drop("id", "pid", "create_time"),
        warehouse,
        "running_summary",
        process_batch,
        interval,
    )
