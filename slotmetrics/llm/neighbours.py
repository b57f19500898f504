"""Pairing each document with the next one, for example to compare successive versions of a text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from slotmetrics.functions.arrays import constant_array


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``next_text`` in id order, wrapping from the last row to the first.

    Uses one shuffle and no global window: each id range also receives a copy of the next range's first row. Rows with
    equal ids are ordered by text. Rows with a null id sort first and are skipped by the wraparound. Null texts become
    empty strings. Other columns are ignored.
    """
    documents = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, documents.rdd.getNumPartitions())
    ids = (
        documents.select("doc_id")
        .repartitionByRange(n_partitions, "doc_id")
        .withColumn("range", spark_partition_id())
    )
    lower_bounds = sorted(
        min_id
        for _, min_id in ids.groupBy("range").agg(F.min("doc_id")).dropna().collect()
    )

    range_index = col("own")
    is_range_start = col("doc_id") == get(
        constant_array(lower_bounds, "bigint"), range_index
    )
    bucketed = documents.withColumn(
        "own", _binary_search_floor(lower_bounds, col("doc_id"))
    )
    bucketed = bucketed.withColumn(
        "lent", explode(sequence(lit(0), when(is_range_start, 1).otherwise(0)))
    )
    bucketed = bucketed.withColumn(
        "range", pmod(range_index - col("lent"), max(len(lower_bounds), 1))
    )
    next_text = lead("text", default="").over(
        Window.partitionBy("range").orderBy("lent", "doc_id", "text")
    )
    paired = bucketed.repartitionById(n_partitions, "range").withColumn(
        "next_text", next_text
    )
    return paired.filter(col("lent") == 0).select("doc_id", "text", "next_text")


def _binary_search_floor(values: list[int], target: Column) -> Column:
    """Binary search the sorted ``values`` for the index of the last one less than or equal to ``target``."""
    values_array = constant_array(values, "bigint")
    steps = constant_array(
        (1 << bit for bit in reversed(range(len(values).bit_length()))), "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(values_array, idx + step) <= target, idx + step
        ).otherwise(idx),
    )
