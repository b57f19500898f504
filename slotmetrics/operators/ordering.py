"""Order-dependent operations that never process a whole table, or a whole group, in a single task.

A window function processes each window partition in one task. These operations instead range-partition
the rows by the sort order, process each range separately, and propagate one summary per range to the next.
``order`` must define a total order with no ties, so that results are deterministic across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from slotmetrics.functions.arrays import constant_array
from slotmetrics.functions.totals import TOTAL
from slotmetrics.sources.storage import materialize

SortOrder = Sequence[Column | str]

ENTRIES_PER_PIECE = 4096


def add_row_numbers(rows: DataFrame, order: SortOrder, name: str = "pos") -> DataFrame:
    """Add consecutive row numbers starting at 0. The result is sorted, so it can be written without another sort."""
    return count_and_number_rows(rows, order, name)[1]


def count_and_number_rows(
    rows: DataFrame, order: SortOrder, name: str = "pos"
) -> tuple[int, DataFrame]:
    """Return the row count, which is a by-product of numbering, and the result of :func:`add_row_numbers`."""
    partitioned_df = _range_partition(rows, order)
    range_stats = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .collect()
    )
    range_stats.sort()
    start_positions = accumulate((row.size for row in range_stats), initial=0)
    offsets = {
        row["_range"]: start - row.first_serial
        for row, start in zip(range_stats, start_positions)
    }
    numbered_df = partitioned_df.withColumn(
        name, col("_serial") + _lookup_by_range(offsets, "bigint")
    ).drop("_range", "_serial")
    return sum(row.size for row in range_stats), numbered_df


def running_total(rows: DataFrame, order: SortOrder, value: str) -> DataFrame:
    """Add ``place`` (the 1-based row number), and the ``running_total`` and ``grand_total`` of a decimal column."""
    partitioned_df = _range_partition(rows, order)
    # Collect the sums in millionths so that they add up exactly as arbitrary-precision Python integers.
    sum_micros = replace(F.sum(value).cast(TOTAL).cast("string"), lit("."))
    range_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(count("*"), coalesce(sum_micros, lit("0")))
        .collect()
    )
    range_ids = [row[0] for row in range_stats]
    row_offsets = accumulate((row[1] for row in range_stats), initial=0)
    prefix_sums = [
        f"{amount}e-6"
        for amount in accumulate((int(row[2]) for row in range_stats), initial=0)
    ]

    range_window = Window.partitionBy("_range").orderBy("_serial")
    return partitioned_df.withColumns(
        {
            "place": _lookup_by_range(dict(zip(range_ids, row_offsets)), "bigint")
            + F.row_number().over(range_window),
            "running_total": _lookup_by_range(dict(zip(range_ids, prefix_sums)), TOTAL)
            + F.sum(value).over(range_window),
            "grand_total": lit(prefix_sums[-1]).cast(TOTAL),
        }
    ).drop("_range", "_serial")


def forward_fill(
    rows: DataFrame, key: str, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows with the same key. The key must not be null.

    This is equivalent to ``lag`` when every row has a value, and to an as-of join on a union of two tables.
    """
    partitioned_df = _range_partition(rows.withColumn("_value", value), [key, *order])
    last_in_range = max_by("_value", when(col("_value").isNotNull(), col("_serial")))
    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, "_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Seed each range with an extra row holding the key's last value from earlier ranges. Its null _serial sorts first.
    seed_rows = (
        partitioned_df.groupBy(key, "_range")
        .agg(last_in_range.alias("_value"))
        .withColumn("_value", last("_value", ignorenulls=True).over(preceding_ranges))
        .filter(col("_value").isNotNull())
    )
    return (
        partitioned_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, last("_value", ignorenulls=True).over(preceding_rows))
        .filter(col("_serial").isNotNull())
        .drop("_value", "_range", "_serial")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every
    task before the shuffle, so each task shuffles only a few rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per key with the ``value_columns`` of its last row, including nulls, and any ``extra_aggs``."""
    last_values = max_by(
        struct(*value_columns), order[0] if len(order) == 1 else struct(*order)
    )
    # This runs as a sort-based aggregation. A leading hash key avoids most comparisons of long strings.
    aggregated_df = rows.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(
        last_values.alias("_last"), *extra_aggs
    )
    return aggregated_df.select("*", "_last.*").drop("_hash", "_last")


def concat_ordered(
    rows: DataFrame, key: str, position: str, text: Column, separator: str
) -> DataFrame:
    """Return one row per key with its strings concatenated in position order (``text``) and their count (``entries``).

    Adjacent entries are concatenated into chunks in parallel, so the final aggregation only concatenates chunks.
    """

    def concat_sorted(order: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order, "text"))).text, separator
        ).alias("text")

    chunks = (
        rows.select(key, position, text.alias("text"))
        .groupBy(key, floor(col(position) / ENTRIES_PER_PIECE).alias("piece"))
        .agg(concat_sorted(position), count("*").alias("entries"))
    )
    return chunks.groupBy(key).agg(
        concat_sorted("piece"), F.sum("entries").alias("entries")
    )


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows, adding the partition id as ``_range`` and a ``_serial`` number that is consecutive within it.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them stable.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*order).withColumns(position_columns))


def _lookup_by_range(values_by_range: dict[int, object], data_type: str) -> Column:
    """Look up a constant for each row's range. There are no more ranges than shuffle partitions."""
    dense_values = (
        values_by_range.get(index, 0)
        for index in range(max(values_by_range, default=0) + 1)
    )
    return constant_array(dense_values, data_type)[col("_range")]
