"""Helpers for streaming queries that update warehouse tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from slotmetrics.sources.storage import materialize
from slotmetrics.sources.tables import VersionedTable
from slotmetrics.warehouse.layout import Warehouse, with_account_bucket

BatchHandler = Callable[[DataFrame, int], None]


def start_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch. A restart may replay the last batch, so the handler must be idempotent."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.path("checkpoints", name)
    )
    return writer.trigger(**trigger).foreachBatch(handler).start()


def make_account_upsert_handler(table: VersionedTable) -> BatchHandler:
    """Create a handler that upserts each changed account's row, tagged with the ``batch_id`` that changed it."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            materialize(
                with_account_bucket(batch_df).withColumn("batch_id", lit(batch_id))
            ),
            ["account_id"],
        )

    return upsert_batch


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch was already applied to the table. The batch ID is committed atomically with the rows."""
    last_batch_id = table.version().marks.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.location} is ahead of its stream's checkpoint; rebuild both in a new warehouse"
        )
    return batch_id == last_batch_id
