"""Filtering, casting and merging of facts. A fact is one write of one slot's metrics for one day."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from slotmetrics import defaults
from slotmetrics.functions.arrays import evaluate_once
from slotmetrics.functions.dates import format_date, epoch_seconds, parse_day, format_ds
from slotmetrics.functions.numbers import parse_metric
from slotmetrics.functions.reuse import built_once
from slotmetrics.functions.totals import metric_totals
from slotmetrics.operators.ordering import count_and_number_rows, last_per_key
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.sieves import build_duplicate_key_filter
from slotmetrics.schemas import (
    CYCLE_SOURCE,
    FACT_COLUMNS,
    FACT_KEY,
    FACT_VALUES,
    ITEM_KEY,
    MAX_COLUMN_LENGTHS,
    METRICS,
    PROVENANCE_COLUMNS,
    REPORT_COLUMNS,
    SUMMED_METRICS,
)
from slotmetrics.sources.storage import materialize


@built_once
def _parse_fact_day() -> Column:
    return parse_day(col("ds"))


def with_day(facts: DataFrame) -> DataFrame:
    """Add ``day``, which is null where ``ds`` cannot be parsed."""
    return facts.withColumn("day", _parse_fact_day())


def filter_dated_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a valid ``day``, adding the column if needed. Tables partitioned by day already have it."""
    if "day" not in facts.columns:
        facts = facts.withColumn("day", evaluate_once(_parse_fact_day()))
    return facts.filter(col("day").isNotNull())


def filter_day_range(
    facts: DataFrame, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return the facts from ``first`` through ``last`` inclusive, with a ``day`` column.

    The filter is pushed down to the scan. It prunes partitions if the table is partitioned by day, and
    otherwise applies to ``ds``, whose strings sort in date order.
    """
    if "day" in facts.columns:
        return facts.filter(col("day").between(first.isoformat(), last.isoformat()))
    return filter_dated_facts(
        facts.filter(col("ds").between(format_ds(first), format_ds(last)))
    )


def report_start_date(as_of: date, days: int = defaults.REPORT_DAYS) -> date:
    """Return the earliest day included in a report as of ``as_of``."""
    return as_of - timedelta(days)


def filter_trailing_days(
    facts: DataFrame, as_of: date, days: int = defaults.REPORT_DAYS
) -> DataFrame:
    """Return the facts from ``days`` before ``as_of`` onward. There is no upper bound, so future days are included."""
    return filter_day_range(facts, report_start_date(as_of, days))


def cast_metrics(facts: DataFrame) -> DataFrame:
    """Cast the metric columns that are present to their types. Invalid values become null."""
    existing_columns = facts.columns
    return facts.withColumns(
        {name: parse_metric(name) for name in METRICS if name in existing_columns}
    )


def current_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Return ``day``, ``pid`` and ``columns`` from the latest write for each slot and valid day.

    Duplicate writes are partially aggregated before the shuffle. The result has at most one row per slot
    and calendar day, however skewed the input was, so windows partitioned by slot are safe.
    """
    return last_per_key(filter_dated_facts(facts), ["day", "pid"], ["id"], columns)


def current_typed_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`current_facts`, but cast the metrics among ``columns`` to their types."""
    typed_metrics = {
        name: evaluate_once(parse_metric(name)) for name in columns if name in METRICS
    }
    return current_facts(facts, *columns).withColumns(typed_metrics)


def exceeds_length_limits(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of ``columns`` exceeds its length limit in the fact table."""
    return reduce(
        or_,
        (
            length(name) > MAX_COLUMN_LENGTHS[name]
            for name in columns
            if name in MAX_COLUMN_LENGTHS
        ),
    )


def differing_columns(old: str, new: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns, using null-safe equality."""
    return concat_ws(
        ",",
        *(when(~col(old)[name].eqNullSafe(col(new)[name]), name) for name in columns),
    )


def build_typed_facts(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Return every fact with its day, publisher, typed metrics and whether it is the current write for its key."""
    duplicate_filter = build_duplicate_key_filter(facts, FACT_KEY)
    duplicate_candidates = duplicate_filter.picked(facts)
    is_last = when(col("id").isNotNull(), True).alias("is_last")
    # Join back on the unique id rather than on the key, so that a hot key stays spread across all tasks.
    latest_writes = duplicate_candidates.groupBy(*FACT_KEY).agg(F.max("id").alias("id"))
    flagged_df = materialize(
        duplicate_candidates.join(latest_writes.select("id", is_last), "id", "left")
    )
    flagged_df = (
        duplicate_filter.rest(facts).select("*", is_last).unionByName(flagged_df)
    )
    return cast_metrics(rules.assign(with_day(flagged_df))).select(
        "id",
        "day",
        format_date(col("day")).alias("display_ds"),
        "pid",
        "publisher",
        *METRICS,
        (col("is_last").isNotNull() & col("day").isNotNull()).alias("is_current"),
    )


def totals_by_date(facts: DataFrame) -> DataFrame:
    """Return the fact count, distinct slot count and metric totals for each ``ds``, including invalid ones."""
    # Count distinct slots separately. In one aggregation, Spark would shuffle partial totals for every slot and date.
    totals = (
        cast_metrics(facts)
        .groupBy("ds")
        .agg(count("*").alias("fact_count"), *metric_totals())
    )
    slot_counts = facts.groupBy(col("ds").alias("counted_ds")).agg(
        count_distinct("pid").alias("slot_count")
    )
    joined_df = totals.join(slot_counts, col("ds").eqNullSafe(col("counted_ds")))
    return joined_df.select("ds", "fact_count", "slot_count", *SUMMED_METRICS)


def deduplicate_writes(writes: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate writes by key.

    ``id`` and ``create_time`` come from the first write by id, and the values and ``extra_columns`` from the last.
    """
    write_count = count("*").alias("write_count")
    deduplicated_df = last_per_key(
        writes,
        FACT_KEY,
        ["id"],
        [*FACT_VALUES, *extra_columns],
        *_first_write_aggregates(),
        write_count,
    )
    return deduplicated_df.select(*FACT_COLUMNS, *extra_columns, "write_count")


def assign_fact_ids(items: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Assign accepted items sequential ids after ``last_id``, in write order. Return the facts and the new last id."""
    rows = items.select(
        *REPORT_COLUMNS,
        *PROVENANCE_COLUMNS,
        epoch_seconds(col("landed_at")).alias("create_time"),
        "day",
    )
    row_count, numbered_df = count_and_number_rows(rows, ITEM_KEY)
    return (
        numbered_df.withColumn("id", col("pos") + last_id + 1).select(
            *FACT_COLUMNS, *PROVENANCE_COLUMNS, "day"
        ),
        last_id + row_count,
    )


def merge_facts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch with assigned ids into the stored facts, leaving one row per key.

    Each source contributes its latest item per key. A landed item overrides one that the warehouse fetched itself only
    if its run started later, and the runner-up is kept as ``rival``. This makes loads idempotent and order-independent.
    """
    merged_df = _resolve_source_conflicts(
        stored.unionByName(batch, allowMissingColumns=True),
        [*FACT_VALUES, *PROVENANCE_COLUMNS],
        *_first_write_aggregates(),
    )
    return with_day(
        merged_df.select("id", *FACT_KEY, "winner.*", "create_time", "rival")
    )


def find_changed_keys(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Return the keys, with their day, that merging ``items`` would insert, update or deduplicate. Reads no metrics."""
    stored_provenance = struct(
        struct(*PROVENANCE_COLUMNS).alias("winner"),
        _runner_up_struct(PROVENANCE_COLUMNS).alias("rival"),
    )
    writes = stored.withColumn("was", stored_provenance).unionByName(
        items.select(*FACT_KEY, *PROVENANCE_COLUMNS), allowMissingColumns=True
    )
    merged_df = _resolve_source_conflicts(
        writes,
        PROVENANCE_COLUMNS,
        F.max("was").alias("was"),
        count("was").alias("stored_rows"),
    )
    return with_day(
        merged_df.filter(
            (col("stored_rows") != 1) | (struct("winner", "rival") != col("was"))
        )
    )


def _first_write_aggregates() -> tuple[Column, Column]:
    return F.min("id").alias("id"), min_by("create_time", "id").alias("create_time")


def _runner_up_struct(columns: Sequence[str]) -> Column:
    return when(
        col("rival.source").isNotNull(), struct(*(f"rival.{name}" for name in columns))
    )


def _resolve_source_conflicts(
    writes: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key, with the ``columns`` of its ``winner`` and runner-up (``rival``), and any ``extra_aggs``."""

    def latest_candidate(is_from_source: Column) -> Column:
        sort_key = when(is_from_source, struct(*ITEM_KEY)).otherwise(
            _runner_up_struct(ITEM_KEY)
        )
        candidate = when(is_from_source, struct(*columns)).otherwise(
            _runner_up_struct(columns)
        )
        return max_by(candidate, when(sort_key.isNotNull(), struct(sort_key, "id")))

    is_fetched = col("source").eqNullSafe(CYCLE_SOURCE)
    fetched = col("fetched")
    other = col("other")
    # This runs as a sort-based aggregation. A leading hash key avoids most comparisons of long strings.
    candidates = writes.groupBy(xxhash64(*FACT_KEY).alias("hash"), *FACT_KEY).agg(
        latest_candidate(is_fetched).alias("fetched"),
        latest_candidate(~is_fetched).alias("other"),
        *extra_aggs,
    )
    other_wins = fetched.isNull() | (other.started > fetched.started)
    runner_up = when(other_wins, fetched).when(other.source.isNotNull(), other)
    return candidates.withColumns(
        {"winner": when(other_wins, other).otherwise(fetched), "rival": runner_up}
    )
