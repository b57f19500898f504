import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, expr, shiftright, xxhash64

from slotmetrics.llm import simhash
from slotmetrics.llm.gray_index import GrayIndex, gray_rank
from slotmetrics.llm.queries import near_duplicates
from slotmetrics.operators import joins
from tests.builders import make_df
from tests.comparing import evaluate_column_function, collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(count, seed):
    """Generate fingerprints where about a third cluster around one centre and the rest form chains or singletons."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(values) < count:
        base = rng.choice([values[0], values[-1], rng.getrandbits(64)])
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    rng.shuffle(values)
    return np.array(values, np.uint64)


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉA b\x0bC",
        "a b c d e",
        "a\u00a0b\x1cc d e f",
        "x y " * 40_000,
        generate_text(1, 500),
    ]
    assert [
        value % 2**64
        for value in evaluate_column_function(spark, simhash.simhash, texts)
    ] == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 1500])
def test_index_finds_each_near_pair_within_groups_exactly_once(count):
    fingerprints = generate_clustered_fingerprints(count, 6)[:count]
    groups = np.arange(count) % 3
    batches = GrayIndex(groups, fingerprints).near_pairs(4)
    actual = sorted(
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    adjacency = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) & (
        groups[:, None] == groups
    )
    assert actual == np.argwhere(np.triu(adjacency, 1)).tolist()


@pytest.mark.parametrize("distance, max_group", [(4, 4096), (4, 200), (0, 50)])
def test_components_match_brute_force_reference(
    spark, many_partitions, distance, max_group
):
    fingerprints = generate_clustered_fingerprints(2000, 7)
    df = make_df(
        spark,
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "doc_id bigint, fingerprint bigint",
    )
    actual = collect_by_id(
        simhash.cluster_fingerprints(df, distance, max_group), "component_id"
    )
    assert actual == dict(enumerate(reference_components(fingerprints, distance)))


@pytest.mark.parametrize(
    "entries, copies",
    [(0, 5), (15 * 10**6, 5), (16 * 10**6, 15), (38 * 10**8, 15), (10**11, 35)],
)
def test_any_four_bit_flips_leave_a_blocking_key_unchanged(entries, copies):
    masks = np.array(simhash.initial_blocking_masks(entries, 4, 4096), np.uint64)
    bit_flips = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    assert len(masks) == copies
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()


def test_wider_blocking_masks_find_all_near_duplicates(spark):
    assert len(simhash.initial_blocking_masks(100_000, 4, 16)) == 15
    bit_flips = expr(
        "aggregate(sequence(1, 4), 0L, (bits, n) -> bits | shiftleft(id % 2, int(xxhash64(id, n) & 63)))"
    )
    paired_fingerprint = xxhash64(shiftright("id", 1)).bitwiseXOR(bit_flips)
    df = spark.range(100_000).select(
        col("id").alias("doc_id"), paired_fingerprint.alias("fingerprint")
    )
    assert (
        simhash.cluster_fingerprints(df, 4, 16)
        .filter("component_id = doc_id - doc_id % 2")
        .count()
        == 100_000
    )


def test_finds_all_near_duplicates_when_groups_span_batches(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    paired_fingerprint = xxhash64(shiftright("id", 1)).bitwiseXOR(col("id") % 2 * 15)
    df = spark.range(20_000).select(
        col("id").alias("doc_id"), paired_fingerprint.alias("fingerprint")
    )
    clustered_df = simhash.cluster_fingerprints(df)
    assert clustered_df.filter("component_id = doc_id - doc_id % 2").count() == 20_000


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text(1, 3000)
    texts = [
        (9, long_text),
        (4, long_text + " more"),
        (5, long_text.upper()),
        (6, generate_text(2)),
        (6, generate_text(2)),
    ]
    texts += [(7, None), (8, ""), (None, long_text)]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (4,), (6,), (7,)]
    assert preserves_conflicting_columns(deduplicated_df)


def test_job_matches_reference_on_sample_documents(spark, medium_data, sample):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in sample("documents"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_components(np.array(fingerprints, np.uint64))
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert collect_rows(near_duplicates(spark, medium_data)) == expected
