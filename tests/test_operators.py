"""Test generic operators against brute-force results, using hot keys and low thresholds to cover every code path."""

import random
from collections import Counter
from decimal import Decimal, localcontext
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, nullif, shiftright, spark_partition_id

from slotmetrics.cli import get_jobs
from slotmetrics.operators import joins, ordering, publishers
from slotmetrics.operators.components import connected_components
from slotmetrics.plans import sql
from slotmetrics.schemas import INPUT_TABLES
from tests.builders import make_df
from tests.comparing import sort_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows and a DataFrame of them in random order.

    About half of the rows have key 0, and most values are null.
    """
    rng = random.Random(2)
    keys = [rng.choice([0, rng.randrange(40)]) for _ in range(3000)]
    rows = [(key, seq, seq if seq % 701 < 2 else None) for seq, key in enumerate(keys)]
    return rows, make_df(
        spark, rng.sample(rows, len(rows)), "key int, turn int, value int"
    )


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_row_numbering_splits_hot_key_across_partitions(skewed, many_partitions):
    rows, df = skewed
    numbered_df = ordering.add_row_numbers(df, ["key", "turn"])
    assert numbered_df.collect() == [
        (*row, pos) for pos, row in enumerate(sorted(rows))
    ]
    assert get_max_partition_size(numbered_df) < len(rows) / 4


def test_row_numbers_are_stable_after_shuffle_file_loss(spark, skewed, many_partitions):
    numbered_rdd = (
        ordering.add_row_numbers(skewed[1], ["key", "turn"]).repartition(3, "pos").rdd
    )
    before = sorted(numbered_rdd.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_rdd.collect()) == before


def test_running_totals_are_exact_at_max_decimal_precision(spark, many_partitions):
    with localcontext(prec=50):
        amounts = [
            Decimal(10**29 - i * 10**27) + Decimal(i) / 10**6 for i in range(230)
        ]
        totals = list(accumulate(amounts))
    df = make_df(spark, list(enumerate(amounts)), "turn int, amount decimal(38,6)")
    actual = collect_rows(
        ordering.running_total(df, ["turn"], "amount"),
        "place",
        "running_total",
        "grand_total",
    )
    assert actual == [
        (row_number, total, totals[-1]) for row_number, total in enumerate(totals, 1)
    ]


def test_forward_fill_crosses_partitions_but_not_keys(skewed, many_partitions):
    rows, df = skewed
    last_value_by_key, expected = {}, []
    for key, seq, value in rows:
        expected.append((key, seq, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    assert collect_rows(
        ordering.forward_fill(df, "key", ["turn"], col("value"), "carried")
    ) == sort_rows(expected)


def test_long_lists_are_concatenated_in_order(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ENTRIES_PER_PIECE", 7)
    rows, df = skewed
    entries_by_key = {
        key: [str(seq) for row_key, seq, _ in rows if row_key == key]
        for key in range(40)
    }
    concatenated_df = ordering.concat_ordered(
        df, "key", "turn", col("turn").cast("string"), ","
    )
    assert collect_rows(concatenated_df) == [
        (key, ",".join(entries), len(entries))
        for key, entries in entries_by_key.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 30)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    left_df = skewed[1].withColumn("key", nullif("key", lit(5)))
    right_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    assert collect_rows(
        joins.salted_join(left_df, right_df, ["key"], how)
    ) == collect_rows(left_df.join(right_df, "key", how))


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    skewed, monkeypatch, many_partitions, configure
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 30)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows, df = skewed
    joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    key_counts = Counter(key for key, _, _ in rows)
    assert collect_rows(joined_df) == sort_rows(
        (*row, key_counts[row[0]]) for row in rows
    )
    assert get_max_partition_size(joined_df) < len(rows) / 3


def test_salted_join_distributes_duplicate_rows(
    spark, monkeypatch, many_partitions, configure
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 30)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates_df = spark.range(0, 3000, 1, 30).select(
        shiftright("id", 20).alias("key")
    )
    assert (
        get_max_partition_size(
            joins.salted_join(duplicates_df, duplicates_df.distinct(), ["key"])
        )
        < 1000
    )


@pytest.mark.parametrize(
    "value, size",
    [
        ("id", 8),
        ("cast(null as string)", 8),
        ("repeat('é', 500)", 1008),
        ("named_struct('a.b', unhex('00ff'))", 26),
        ("array_repeat(0L, 100)", 816),
        ("map('key', repeat('x', 1000))", 1059),
    ],
)
def test_size_estimate_includes_nulls_and_nested_values(spark, value, size):
    assert joins.estimate_size_bytes(
        spark.range(3).selectExpr(f"{value} as `odd.name`")
    ) == 3 * (16 + size)


@pytest.mark.parametrize("inline_limit", [500, 1])
def test_rules_match_literally_and_by_priority(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(publishers, "MAX_INLINE_RULES", inline_limit)
    rules_df = make_df(
        spark,
        [(9, "bravo"), (2, "alpha"), (5, "i.o+"), (7, "😀")],
        INPUT_TABLES["publisher_rules"],
    )
    rules = publishers.PublisherRules(rules_df, {"other": "其他"})
    expected = [
        (None, "unknown", []),
        ("", "其他", []),
        ("ALPHA iXoo", "其他", []),
        ("bravo_alpha alpha", "alpha", [2, 9]),
        ("😀i.o+", "i.o+", [5, 7]),
    ]
    names_df = make_df(spark, [row[:1] for row in expected], "slot_name string")
    assert collect_rows(rules.with_matching_rules(rules.assign(names_df))) == expected


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(200), 200)
    star_edges = [(1500, node) for node in range(1000, 2000)]
    cycle_edges = [(3000 + node, 3000 + (node + 1) % 9) for node in range(9)]
    edges_df = make_df(
        spark,
        [
            *zip(path_nodes, path_nodes[1:]),
            *star_edges,
            *cycle_edges,
            *cycle_edges,
            (5000, 5000),
        ],
        "one int, other int",
    )
    components = [range(200), range(1000, 2000), range(3000, 3009)]
    assert collect_rows(connected_components(edges_df)) == [
        (node, component[0]) for component in components for node in component[1:]
    ]
