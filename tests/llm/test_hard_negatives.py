"""Tests for hard negative mining. All test vectors, including the malformed ones, are synthetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from slotmetrics.llm import segment_bounds
from slotmetrics.llm.hard_negatives import MiningConfig, mine_hard_negatives
from slotmetrics.llm.queries import build_training_triplets
from slotmetrics.llm.segment_bounds import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    SegmentIndex,
    top_k_per_band,
    compute_score_bounds,
)
from slotmetrics.llm.tables import read_corpus_table
from tests.comparing import collect_rows
from tests.llm.corpora import with_conflicting_columns, write_corpus


@pytest.fixture
def table(spark, tmp_path):
    return lambda embeddings: read_corpus_table(
        spark, write_corpus(tmp_path, embeddings=embeddings), "embeddings"
    )


def clip_score(score):
    return max(LOWEST_SCORE, min(score, HIGHEST_SCORE))


def brute_force_triples(embeddings, anchor_modulus, config=MiningConfig()):
    valid_rows = {}
    for vec_id, vector, label in embeddings:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [clip_score(math.floor(config.scale * x)) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_modulus == 0):
        label, anchor_vector = valid_rows[anchor]
        scores = {
            candidate: clip_score(sum(x * y for x, y in zip(anchor_vector, vector)))
            for candidate, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][: config.positives]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            hard_negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda dim: arrays(np.int64, (4, dim), elements=st.integers(-(2**40), 2**40))
    )
)
def test_bounds_contain_exact_score_and_tighten_with_each_level(vectors):
    index = SegmentIndex(vectors)
    all_indices = np.arange(len(vectors))
    exact_scores = vectors.astype(object) @ vectors.astype(object).T
    previous_width = np.inf
    for level in range(len(index.levels)):
        lower, upper = compute_score_bounds(
            index, all_indices, index, all_indices, level
        )
        assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
        assert (upper - lower <= previous_width * 1.001).all()
        previous_width = upper - lower


def test_prunes_most_smooth_vector_pairs_before_exact_scoring(monkeypatch):
    pair_counts = []
    original_scores = segment_bounds._scores
    monkeypatch.setattr(
        segment_bounds,
        "_scores",
        lambda *args: pair_counts.append(len(args[-1])) or original_scores(*args),
    )
    vectors = np.random.default_rng(1).integers(-9, 10, (40_000, 64)).cumsum(axis=1)
    lower_bounds = np.full((10, 1), LOWEST_SCORE)
    upper_bounds = np.full((10, 1), HIGHEST_SCORE)

    def allow_all_pairs(group, chunk):
        return np.ones((len(group), len(chunk)), bool)

    [top_k] = top_k_per_band(
        SegmentIndex(vectors[:10]),
        SegmentIndex(vectors),
        allow_all_pairs,
        lower_bounds,
        upper_bounds,
        5,
    )
    assert (
        top_k[2].tolist()
        == np.argsort(-(vectors[:10] @ vectors.T), kind="stable")[:, :5]
        .ravel()
        .tolist()
    )
    assert sum(pair_counts) < 0.1 * 10 * len(vectors)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 3, 0, 90, scale=3, block_values=400)]
)
def test_triples_match_brute_force_with_ties_and_skew(table, many_partitions, mining):
    rng = random.Random(2)
    hot_vector = [rng.gauss(0.2, 0.3) for _ in range(37)]
    vectors = [
        hot_vector if rng.random() < 0.33 else [rng.gauss(0, 0.4) for _ in hot_vector]
        for _ in range(150)
    ]
    embeddings = [
        (vec_id, vector, rng.choice([0, 0, 1, 2]))
        for vec_id, vector in enumerate(vectors, -20)
    ]
    expected = brute_force_triples(embeddings, 7, mining)
    assert len(expected) > 100
    assert (
        collect_rows(
            mine_hard_negatives(table(embeddings), col("vec_id") % 7 == 0, mining)
        )
        == expected
    )


def test_handles_edge_case_rows(table):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [1.0],
        [-1.0, -0.001],
    ]
    vectors += [
        [0.9, 0.5, 7.0],
        [1.0, 0.5],
        [1e6 + 0.004, 1.0],
        [1e6, 0.996],
        [1e30, 1e30],
        [-1e30, 2.0],
    ]
    embeddings = [
        (3 * index + label, vector, label)
        for index, vector in enumerate(vectors)
        for label in (0, 1)
    ]
    embeddings += [
        (None, [1.0], 0),
        (100, [1.0], None),
        (101, [1.0], 5),
        (102, [2.0], 1),
        (102, [3.0], 0),
    ]
    embeddings += embeddings[-12:]
    embeddings_df = with_conflicting_columns(
        table(embeddings).withColumnRenamed("label", "topic")
    ).withColumn("id", lit("id"))
    result_df = mine_hard_negatives(
        embeddings_df, lit(True), MiningConfig(positives=20), label="topic"
    )
    assert collect_rows(result_df) == brute_force_triples(
        embeddings, 1, MiningConfig(positives=20)
    )


@pytest.mark.parametrize(
    "embeddings", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 1)]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(
    spark, tmp_path, embeddings
):
    assert (
        build_training_triplets(
            spark, write_corpus(tmp_path, embeddings=embeddings)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "options",
    [{"positives": 0}, {"low_percent": 90, "high_percent": 80}, {"high_percent": 101}],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MiningConfig(**options)


def test_job_has_full_recall_on_sample_embeddings_without_broadcast(
    spark, medium_data, sample
):
    triples_df = build_training_triplets(spark, medium_data)
    assert collect_rows(triples_df) == brute_force_triples(
        [tuple(row.values()) for row in sample("embeddings")], 100
    )
    assert "Broadcast" not in triples_df._jdf.queryExecution().executedPlan().toString()
