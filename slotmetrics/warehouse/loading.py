"""Load responses into the fact table and maintain the run records.

A load writes the quarantine and run records separately and idempotently. Its facts and ledger entries are committed
last, in one atomic step, so a load that is interrupted at any point is completed by the next one.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from slotmetrics.functions.bodies import FieldMapping
from slotmetrics.operators.facts import (
    find_changed_keys,
    deduplicate_writes,
    merge_facts,
    assign_fact_ids,
    with_day,
)
from slotmetrics.operators.joins import join_lookup, salted_join
from slotmetrics.operators.responses import (
    decode_responses,
    is_accepted,
    validate_items,
    build_quarantine_rows,
    repair_items,
    deduplicate_response_scan,
)
from slotmetrics.operators.runs import run_date, build_run_records
from slotmetrics.operators.sieves import (
    BloomFilter,
    build_key_filter,
    build_duplicate_key_filter,
)
from slotmetrics.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    ITEM_KEY,
    LANDED_SOURCE,
    PROVENANCE_COLUMNS,
)
from slotmetrics.sources.storage import materialize
from slotmetrics.sources.tables import COMPACTION_FOLDER_THRESHOLD
from slotmetrics.warehouse.commits import Commit, Snapshot
from slotmetrics.warehouse.layout import FACTS_PER_BUCKET, Warehouse
from slotmetrics.warehouse.ledger import register_responses, reset_ledger


def recreate_fact_table(
    warehouse: Warehouse, facts_df: DataFrame, one_row_per_key: bool = False
) -> None:
    """Replace the live facts with ``facts_df``, partitioned by day. New IDs continue from the highest stored ID.

    The archive is preserved. The ledger is cleared, so the next load reapplies all responses.
    """
    last_id, num_buckets = _get_max_id_and_bucket_count(facts_df)
    with Commit(warehouse) as commit:
        if retired_days := commit.retired_days:
            commit.mark(last_id=max(last_id, commit.last_id))
        else:
            commit.mark(
                last_id=last_id,
                buckets=warehouse.buckets or max(num_buckets, commit.base.buckets),
            )
        if one_row_per_key:
            duplicate_filter = build_duplicate_key_filter(facts_df, FACT_KEY)
            deduplicated_df = deduplicate_writes(duplicate_filter.picked(facts_df))
            unique_df = duplicate_filter.rest(facts_df).select(*FACT_COLUMNS)
            live_version = commit.replace_live(
                commit.base.folders, with_day(deduplicated_df), with_day(unique_df)
            )
        else:
            live_version = commit.replace_live(
                commit.base.folders, scanned=with_day(facts_df)
            )
        days_to_deduplicate = {
            day
            for day in live_version.partitions
            if not one_row_per_key or day in retired_days
        }
        commit.mark(
            unfolded_days=sorted(
                days_to_deduplicate | retired_days.intersection(commit.unfolded_days)
            ),
            replayed_id=None,
        )
        reset_ledger(commit)


def create_fact_table_if_missing(
    warehouse: Warehouse, facts_df: DataFrame, one_row_per_key: bool = True
) -> None:
    """Create the fact table from ``facts_df`` unless it already exists."""
    if not warehouse.facts.exists():
        recreate_fact_table(warehouse, facts_df, one_row_per_key)


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    seed_df: DataFrame | None = None,
    source: str = LANDED_SOURCE,
    fields: FieldMapping = None,
) -> None:
    """Upsert new responses into the fact table, quarantine invalid records, and record the runs."""
    with Commit(warehouse) as commit:
        upsert_items(
            commit, _process_new_responses(commit, responses, source, fields), seed_df
        )


def append_responses(
    warehouse: Warehouse, responses: DataFrame, fields: FieldMapping = None
) -> None:
    """Append a fact for each accepted item in the new responses, even if its day and slot already exist."""
    with Commit(warehouse) as commit:
        if (
            items_df := _process_new_responses(commit, responses, LANDED_SOURCE, fields)
        ) is not None:
            batch, last_id = assign_fact_ids(items_df, commit.last_id)
            if warehouse.summary.exists():
                commit.meanwhile(commit.log_changes, batch.limit(0), batch)
            commit.add_facts(batch)
            commit.mark(last_id=last_id)


def process_responses(
    commit: Commit,
    responses: DataFrame,
    source: str = LANDED_SOURCE,
    fields: FieldMapping = None,
) -> DataFrame:
    """Decode responses once, quarantine invalid records, record the runs, and return the accepted items."""
    commit.meanwhile(record_runs, commit.warehouse, responses, source)
    malformed_body = when(col("status") == "malformed", col("body"))
    decoded_df = decode_responses(
        deduplicate_response_scan(responses), fields
    ).withColumn("body", malformed_body)
    validated_df = materialize(validate_items(decoded_df, keep_empty=True)).withColumn(
        "source", lit(source)
    )
    commit.meanwhile(_write_quarantine, commit.warehouse, validated_df)
    return validated_df.filter(is_accepted())


def upsert_items(
    commit: Commit, items_df: DataFrame | None, seed_df: DataFrame | None = None
) -> None:
    """Upsert any given items into the live or archived facts, leaving one row per day and slot.

    Only changed day partitions are rewritten, or only their changed buckets if the table is bucketed. A missing table
    is initialized from ``seed_df`` in the same write. Duplicate keys left by a restore or an append are also merged.
    """
    warehouse = commit.warehouse
    batch = commit.live_facts([])
    if commit.base.number == 0 and seed_df is not None:
        last_id, num_buckets = _get_max_id_and_bucket_count(seed_df)
        commit.mark(buckets=warehouse.buckets or num_buckets)
        partitions = []
        stored = batch.unionByName(with_day(seed_df), allowMissingColumns=True)
        duplicate_filter = _find_duplicate_keys(stored, items_df)
    else:
        partitions = commit.unfolded_days + (
            [] if items_df is None else commit.parts_of(items_df)
        )
        last_id = commit.last_id
        if partitions:
            candidates_df = commit.all_facts(partitions)
            duplicate_filter = _find_duplicate_keys(candidates_df, items_df)
            partitions = _find_affected_partitions(
                commit, candidates_df, items_df, duplicate_filter
            )
        if not partitions:
            commit.mark(unfolded_days=[])
            return
        stored = commit.all_facts(partitions)
        items_df = (
            None
            if items_df is None
            else items_df.filter(
                warehouse.facts.lies_in(partitions, commit.base.buckets)
            )
        )

    if items_df is not None:
        batch, last_id = assign_fact_ids(items_df, last_id)
    if partitions and not commit.unfolded_days and warehouse.summary.exists():
        commit.meanwhile(_log_upsert_changes, commit, stored, batch)
    unique_df = duplicate_filter.rest(
        stored.unionByName(batch, allowMissingColumns=True)
    )
    commit.replace_facts(
        partitions,
        merge_facts(duplicate_filter.picked(stored), duplicate_filter.picked(batch)),
        unique_df,
    )
    commit.mark(last_id=last_id, unfolded_days=[])


def deduplicate_facts(warehouse: Warehouse) -> None:
    """Deduplicate by day and slot, taking ``id`` and ``create_time`` from the lowest ID and the rest from the highest.

    Only partitions with duplicates are rewritten, unless the days have outgrown their buckets or the warehouse
    specifies a different bucket count. In that case all facts are rebucketed.
    """
    with Commit(warehouse) as commit:
        num_buckets = warehouse.buckets or max(
            _get_max_id_and_bucket_count(commit.live_facts())[1], commit.base.buckets
        )
        needs_rebucketing = num_buckets != commit.base.buckets
        partitions = (
            commit.retired_days.union(commit.base.partitions)
            if needs_rebucketing
            else commit.unfolded_days
        )
        stored = commit.all_facts(partitions)
        duplicate_filter = build_duplicate_key_filter(stored, FACT_KEY)
        if not needs_rebucketing:
            key_counts_df = (
                duplicate_filter.picked(stored).groupBy("day", *FACT_KEY).count()
            )
            partitions = commit.parts_of(key_counts_df.filter(col("count") > 1))
            stored = commit.all_facts(partitions)
        commit.mark(buckets=num_buckets, unfolded_days=[])
        if partitions:
            deduplicated_df = with_day(
                deduplicate_writes(
                    duplicate_filter.picked(stored), *PROVENANCE_COLUMNS, "rival"
                )
            )
            commit.replace_facts(
                partitions, deduplicated_df, duplicate_filter.rest(stored)
            )


def append_missing_writes(warehouse: Warehouse, journal_df: DataFrame) -> None:
    """Append the journal facts whose IDs are missing from the warehouse, without modifying them.

    The table stores a high-water mark of replayed IDs, so writes since removed by deduplication are not reinserted.
    """
    max_id, _ = _get_max_id_and_bucket_count(journal_df)
    with Commit(warehouse) as commit:
        if (replayed_id := commit.base.marks.get("replayed_id")) is not None:
            journal_df, max_id = journal_df.filter(col("id") > replayed_id), max(
                max_id, replayed_id
            )
        stored = commit.all_facts()
        stored_id_filter = build_key_filter(stored, ["id"])
        missing_df = materialize(
            stored_id_filter.picked(journal_df).join(stored, "id", "left_anti")
        )
        commit.add_facts(
            with_day(stored_id_filter.rest(journal_df).unionByName(missing_df))
        )
        commit.mark(last_id=max(max_id, commit.last_id), replayed_id=max_id)


def replay_quarantined_items(warehouse: Warehouse) -> DataFrame:
    """Upsert the quarantined items that can be repaired, then store and return each item's ``outcome``.

    The outcome is ``rejected``, ``stored``, or ``superseded`` by a later write. The quarantine is left unchanged.
    """
    items_df = materialize(
        repair_items(warehouse.quarantine.read()).drop("content", "item")
    )
    usable_df = items_df.filter("is_usable")
    with Commit(warehouse) as commit:
        upsert_items(commit, usable_df)

    facts_df = build_key_filter(usable_df, FACT_KEY).picked(
        Snapshot(warehouse).all_facts(commit.parts_of(usable_df))
    )
    current_df = facts_df.select(
        *FACT_KEY,
        struct(*ITEM_KEY).alias("winner"),
        col("revenue").alias("table_revenue"),
    )
    outcome = when(~col("is_usable"), "rejected").when(
        struct(*ITEM_KEY) == col("winner"), "stored"
    )
    outcomes_df = salted_join(items_df, current_df, FACT_KEY, "left").select(
        *ITEM_KEY,
        "verdict",
        *FACT_KEY,
        "rate",
        outcome.otherwise("superseded").alias("outcome"),
        when(col("is_usable"), col("table_revenue")).alias("table_revenue"),
    )
    return warehouse.publish("replay_outcomes", outcomes_df)


def record_runs(
    warehouse: Warehouse, responses: DataFrame, source: str = LANDED_SOURCE
) -> None:
    """Maintain one status record per run, updating it as more of the run's responses arrive.

    Only the partitions for these runs' start dates are read, and only those with new responses are rewritten.
    """
    runs_table = warehouse.runs
    base_version = warehouse.runs.version()
    if not base_version.folders:
        runs_table.replace(base_version, [], build_run_records(responses, source))
        return
    stored = runs_table.read(
        runs_table.partitions_of(responses.select(run_date())), base_version
    )
    records_df = materialize(build_run_records(responses, source, stored))
    if changed_dates := runs_table.partitions_of(records_df.filter("has_grown")):
        runs_table.replace(
            base_version,
            changed_dates,
            records_df.filter(runs_table.lies_in(changed_dates)),
        )


def _process_new_responses(
    commit: Commit, responses: DataFrame, source: str, fields: FieldMapping
) -> DataFrame | None:
    new_responses = register_responses(commit, responses, source)
    return (
        None
        if new_responses is None
        else process_responses(commit, new_responses, source, fields)
    )


def _write_quarantine(warehouse: Warehouse, judged: DataFrame) -> None:
    warehouse.quarantine.append_new(build_quarantine_rows(judged), ITEM_KEY)
    warehouse.quarantine.compact(COMPACTION_FOLDER_THRESHOLD)


def _log_upsert_changes(commit: Commit, stored: DataFrame, batch: DataFrame) -> None:
    replaced_df = join_lookup(
        stored, batch.select(*FACT_KEY).distinct(), FACT_KEY, "left_semi"
    )
    commit.log_changes(replaced_df, merge_facts(replaced_df, batch))


def _find_duplicate_keys(stored: DataFrame, items_df: DataFrame | None) -> BloomFilter:
    """Build a Bloom filter of the keys with multiple writes. Rows with any other key are unaffected by a merge."""
    keys_df = stored.select(*FACT_KEY)
    return build_duplicate_key_filter(
        keys_df if items_df is None else keys_df.union(items_df.select(*FACT_KEY)),
        FACT_KEY,
    )


def _find_affected_partitions(
    commit: Commit,
    stored: DataFrame,
    items_df: DataFrame | None,
    duplicate_filter: BloomFilter,
) -> list[str]:
    """Return the partitions in which a merge would insert, update or deduplicate a key."""
    items_df = stored.limit(0) if items_df is None else items_df
    changed_keys_df = find_changed_keys(
        duplicate_filter.picked(stored), duplicate_filter.picked(items_df)
    )
    return commit.parts_of(
        changed_keys_df.select("day", "pid").union(
            duplicate_filter.rest(items_df).select("day", "pid")
        )
    )


def _get_max_id_and_bucket_count(facts_df: DataFrame) -> tuple[int, int]:
    """Return the maximum ID and the largest day's bucket count, rounded up to a power of two so it rarely changes."""
    daily_stats_df = facts_df.groupBy("ds").agg(
        F.max("id").alias("id"), count("*").alias("facts")
    )
    max_id, max_daily_count = daily_stats_df.agg(F.max("id"), F.max("facts")).first()
    return (
        max_id or 0,
        1 << (math.ceil((max_daily_count or 1) / FACTS_PER_BUCKET) - 1).bit_length(),
    )
