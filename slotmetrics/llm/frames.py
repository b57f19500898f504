"""DataFrame helpers shared by several operators. None of them makes assumptions about the caller's column names."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import top_n_per_group

_HASH_BUCKETS = 1 << 52
# Oversample by this many texts so that random variation does not leave even a very small sample short.
_OVERSAMPLE_MARGIN = 50
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def look_up(df: DataFrame, key: Column, lookup: DataFrame, name: str) -> DataFrame:
    """Left-join a key-value table with unique keys and add the value as column ``name``, or null if unmatched.

    The join is null-safe. The table is broadcast if its measured size is small; otherwise hot keys are salted.
    """
    packed = df.select(struct("*").alias("row"), struct(key.alias("key")).alias("key"))
    keyed_lookup = lookup.toDF("key", "value").select(
        struct("key").alias("key"), "value"
    )
    temp_col = unique_column_name(df, "found")
    joined = join_lookup(packed, keyed_lookup, ["key"], "left").select(
        "row.*", col("value").alias(temp_col)
    )
    return joined.withColumn(name, col(temp_col)).drop(temp_col)


def hash_to_uniform(*cols: Column) -> Column:
    """Hash the given columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / _HASH_BUCKETS


def sample_per_label(labelled: DataFrame, n_per_label: int) -> DataFrame:
    """Sample up to ``n_per_label`` distinct texts per ``label`` by hash, with their 1-based rank in ``place``.

    Duplicate, null and empty texts are ignored. Texts are downsampled map-side, so apart from their hashes only
    about twice the sample size is shuffled.
    """
    labelled = labelled.select("label", "text").filter(
        col("label").isNotNull() & (col("text") != "")
    )
    rate = (2 * n_per_label + _OVERSAMPLE_MARGIN) / count_distinct(xxhash64("text"))
    rates = labelled.groupBy("label").agg(rate.alias("rate"))
    hashed = join_lookup(labelled, rates, ["label"]).withColumn(
        "draw", hash_to_uniform(col("text"))
    )
    downsampled = hashed.filter(col("draw") < col("rate")).drop("rate").distinct()
    return top_n_per_group(downsampled, ["label"], ["draw", "text"], n_per_label).drop(
        "draw"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete each query's shuffle files as soon as it ends. Use for full-dataset shuffles."""
    return changed_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
