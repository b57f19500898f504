"""Ledger of loaded responses, which ensures each response is applied to the facts exactly once.

The ledger is a bitmap with one bit per response, packed into words of 64 consecutive positions within a run and
partitioned by run date. It is committed atomically with the facts and survives their deduplication and archiving, so a
superseded or archived item is never reloaded. Identifying new responses does not require reading their bodies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, collect_set, lit

from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.runs import RUN_KEY, with_bitmap_position
from slotmetrics.sources.storage import materialize
from slotmetrics.sources.tables import NULL_PARTITION
from slotmetrics.warehouse.commits import Commit
from slotmetrics.warehouse.layout import Warehouse


def reset_ledger(commit: Commit, entries_df: DataFrame | None = None) -> None:
    """Replace the ledger's contents with the given entries. Streams then replay all their responses against it."""
    ledger = commit.warehouse.ledger
    if existing_partitions := ledger.version_with(commit.base).partitions:
        commit.mark(ledger_reset=commit.base.number + 1)
    commit.replace_pinned(ledger, existing_partitions, entries_df)


def get_checkpoint_name(warehouse: Warehouse) -> str:
    """The name of the answer stream's checkpoint. An earlier one would skip files that the ledger has forgotten."""
    reset_version = warehouse.facts.version().marks.get("ledger_reset")
    return f"facts-since-{reset_version}" if reset_version else "facts"


def register_responses(
    commit: Commit, responses: DataFrame, source: str
) -> DataFrame | None:
    """Record responses in the ledger as part of a commit. Return the new responses, or None if there are none.

    Only the responses' run date partitions are read, and only those with new responses are rewritten.
    """
    ledger = commit.warehouse.ledger
    ledger_version = ledger.version_with(commit.base)
    positioned_df = with_bitmap_position(responses, source)
    bitmaps_df = positioned_df.groupBy(*RUN_KEY, "word").agg(
        bit_or("bits").alias("bits")
    )
    if not ledger_version.folders:
        if commit.base.number and responses.isEmpty():
            return None
        commit.meanwhile(commit.replace_pinned, ledger, [], bitmaps_df)
        return responses

    bitmaps_df = materialize(bitmaps_df)
    stored_df = ledger.read(
        ledger.partitions_of(bitmaps_df), ledger_version
    ).withColumn("known_bits", col("bits"))
    grouped = stored_df.unionByName(
        bitmaps_df.withColumn("known_bits", lit(0))
    ).groupBy(*RUN_KEY, "word")
    new_bits = bit_or("bits").bitwiseXOR(bit_or("known_bits"))
    merged_df = materialize(
        grouped.agg(bit_or("bits").alias("bits"), new_bits.alias("new_bits"))
    )

    changed_df = merged_df.filter(col("new_bits") != 0)
    run_date = coalesce(col("run_date").cast("string"), lit(NULL_PARTITION))
    changed_dates, min_run_id, max_run_id = changed_df.agg(
        collect_set(run_date), F.min("run_id"), F.max("run_id")
    ).first()
    if not changed_dates:
        return None
    commit.meanwhile(
        commit.replace_pinned,
        ledger,
        changed_dates,
        merged_df.filter(ledger.lies_in(changed_dates)),
    )

    # Run IDs increase over time, so a range filter lets the scan skip files of older responses.
    recent_df = positioned_df.filter(col("run_id").between(min_run_id, max_run_id))
    joined_df = join_lookup(
        recent_df, changed_df.select("run_id", "word", "new_bits"), ["run_id", "word"]
    )
    return joined_df.filter(col("bits").bitwiseAND(col("new_bits")) != 0).select(
        responses.columns
    )
