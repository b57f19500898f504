import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log

from slotmetrics.llm import mixing
from slotmetrics.llm.frames import hash_to_uniform
from slotmetrics.llm.queries import source_mix
from tests.builders import make_df
from tests.comparing import evaluate_column_function, collect_rows
from tests.llm.corpora import (
    collect_by_id,
    preserves_conflicting_columns,
    with_conflicting_columns,
    write_corpus,
)

DOCUMENTS_SCHEMA = "doc_id bigint, source string, words bigint, quality double"


def run_mix_sources(df, weighting, **options):
    return mixing.mix_sources(df, weighting, col("words"), col("quality"), **options)


def select_within_budget(documents, budget):
    selected = set()
    for row in documents:
        if row.size <= budget:
            selected.add(row)
            budget -= row.size
    return selected, budget


@pytest.mark.parametrize("keys_per_pass", [1000, 8])
def test_selection_matches_greedy_reference_per_source(
    spark, many_partitions, monkeypatch, keys_per_pass
):
    monkeypatch.setattr(mixing, "KEYS_PER_PASS", keys_per_pass)
    rng = random.Random(4)
    sources = ["hot"] * 4 + ["b", "c", None]
    rows = [
        (n, rng.choice(sources), rng.randint(0, 50), rng.uniform(0.1, 5))
        for n in range(4000)
    ]
    rows += [
        (-n, f"few{n % 20}", int(30 * rng.paretovariate(1)), 1.0) for n in range(1, 200)
    ]
    df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    mixed_df = run_mix_sources(df, mixing.cyclic_weights([1, 2, 3]), share=0.3).filter(
        "size > 0"
    )
    keyed_df = mixed_df.withColumn(
        "key", -log(hash_to_uniform(lit(0), col("doc_id"))) / col("quality")
    )
    for _, source_rows in groupby(
        keyed_df.orderBy("source", "key").collect(), lambda row: row.source
    ):
        source_rows = list(source_rows)
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        selected, shortfall = select_within_budget(source_rows, remainder)
        smallest_unselected = min(
            (row for row in source_rows if row not in selected),
            key=lambda row: row.size,
        )
        swapped_out, excess = select_within_budget(
            (row for row in source_rows[::-1] if row in selected),
            smallest_unselected.size - shortfall,
        )
        if shortfall > 0.5 and excess <= shortfall:
            selected = selected - swapped_out | {smallest_unselected}
        assert {row for row in source_rows if row.copies > epochs} == selected
        assert all(
            row.copies - epochs in (0, 1) and row.taken == row.copies * row.words
            for row in source_rows
        )


def test_duplicate_rows_are_sampled_individually(spark, many_partitions):
    df = make_df(
        spark,
        [(1, "a", 10, 1.0)] * 1000 + [(None, None, 10, 1.0)] * 1000,
        DOCUMENTS_SCHEMA,
    )
    mixed_df = run_mix_sources(
        with_conflicting_columns(df), mixing.cyclic_weights([1, 2])
    )
    assert collect_rows(mixed_df.groupBy("source").agg(count("*"), F.sum("taken"))) == [
        (None, 1000, 13_330),
        ("a", 1000, 6670),
    ]


def test_small_corpus_with_long_documents_approximates_targets(spark, small_data):
    totals = (
        source_mix(spark, small_data)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= 0.05 * target
        for _, target, sampled_size in totals
    )


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark, tmp_path):
    sizes = {"B": 1000, "a": 90, "é": 10, None: 100}
    rows = [
        (n, "w " * size, None, source, None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    targets = collect_by_id(
        source_mix(spark, write_corpus(tmp_path, documents=rows)), "target", "source"
    )
    assert targets == pytest.approx({"B": 600, "a": 270, "é": 30, None: 300})


def test_higher_quality_documents_are_sampled_more_often(spark):
    df = make_df(
        spark, [(n, "s", 1, 1.0 + 3 * (n % 2)) for n in range(4000)], DOCUMENTS_SCHEMA
    )
    mixed_df = run_mix_sources(df, mixing.fixed_weights({"s": 1}), share=0.1)
    counts_by_quality = Counter(
        row.quality for row in mixed_df.filter("copies = 1").collect()
    )
    assert counts_by_quality.total() == 400
    assert 3 < counts_by_quality[4.0] / counts_by_quality[1.0] < 5


def test_handles_edge_case_rows(spark):
    rows = [(1, "a", 10, None), (1, "a", 10, None), (None, "a", None, 0.0)]
    rows += [(2, "none", 0, math.nan), (3, "unwanted", 20, 1.0)]
    mixed_df = run_mix_sources(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        mixing.fixed_weights({"a": 1, "none": 5}),
    )
    assert preserves_conflicting_columns(mixed_df)
    expected = [(None, 40, 0), (1, 40, 20), (1, 40, 20), (2, 0, 0), (3, 0, 0)]
    assert collect_rows(mixed_df, "doc_id", "target", "taken") == expected
    assert collect_rows(
        mixing.explode_copies(mixed_df.filter("size > 0")), "doc_id", "epoch"
    ) == [(1, 0), (1, 0), (1, 1), (1, 1)]


def test_source_with_null_ids_approximates_target(spark):
    df = make_df(
        spark, [(None, "s", words, 1.0) for words in range(1, 401)], DOCUMENTS_SCHEMA
    )
    mixed_df = run_mix_sources(df, mixing.fixed_weights({"s": 1}), share=0.3)
    sampled_size, target = mixed_df.agg(F.sum("taken"), F.max("target")).first()
    assert abs(sampled_size - target) <= 200


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\r\n", "a\u00a0b c\x0bd", "w " * 300_000]
    assert evaluate_column_function(spark, mixing.word_count, texts) == [
        0,
        0,
        0,
        3,
        300_000,
    ]


def test_job_approximates_targets_and_is_deterministic(spark, medium_data, configure):
    mixed_df = source_mix(spark, medium_data)
    totals = (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.sum("size"))
        .collect()
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size, _ in totals
    )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[4] for row in totals)
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_rows(source_mix(spark, medium_data)) == collect_rows(mixed_df)
