"""Equi-joins for data with skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It does
not handle the common case where one side was just aggregated by the join key, so these joins salt hot
keys themselves. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from slotmetrics.sources.storage import is_materialized, materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SHARD = 5_000
# Splitting a key into more shards than a stage has tasks adds no parallelism.
MAX_SHARDS = 100_000
# Only this many of the hottest keys are salted. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
_WORD_BYTES = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a derived lookup table, using a broadcast join if its measured size is small, else a salted join."""
    lookup = lookup if is_materialized(lookup) else materialize(lookup)
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with each hot key of ``rows`` salted into shards. Only rows of ``right`` with a hot key are replicated.

    The join keys must have the same types on both sides. Null keys are salted too, although they match
    nothing. The salt is derived from the row's content and partition id, so it is deterministic across task
    retries, and even exact duplicates stay as widely distributed as they were before.
    """
    hot_keys = (
        rows.groupBy(xxhash64(*keys).alias("_key"))
        .agg(least(ceil(count("*") / ROWS_PER_SHARD), lit(MAX_SHARDS)).alias("_shards"))
        .filter(col("_shards") > 1)
        .orderBy(desc("_shards"), "_key")
        .limit(MAX_SALTED_KEYS)
    )
    num_shards = coalesce("_shards", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        sharded_df = df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return sharded_df.select(*df.columns, salt.alias("_salt"))

    salted_left = with_salt(
        rows, pmod(xxhash64(*rows.columns, spark_partition_id()), num_shards)
    )
    replicated_right = with_salt(right, explode(sequence(lit(0), num_shards - 1)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of the rows in Spark's row format, in bytes. Only variable-length values are read."""
    return (
        rows.select(struct("*").alias("row"))
        .agg(F.sum(_estimate_value_bytes(col("row"), rows.schema)))
        .first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size: one word, even for null, plus the content of string, binary and nested values."""
    header_bytes = lit(_WORD_BYTES)
    match kind:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case StructType():
            content_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                header_bytes,
            )
        case ArrayType():
            content_bytes = aggregate(
                value,
                header_bytes,
                lambda acc, element: acc
                + _estimate_value_bytes(element, kind.elementType),
            )
        case MapType():
            content_bytes = _estimate_value_bytes(
                map_keys(value), ArrayType(kind.keyType)
            )
            content_bytes += _estimate_value_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return header_bytes
    return coalesce(content_bytes, lit(0)) + _WORD_BYTES
