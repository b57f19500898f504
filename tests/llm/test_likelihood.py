"""All texts in this module, including the shuffled ones, are synthetic test data."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from slotmetrics.llm.backoff_automaton import ROOT, BackoffAutomaton, NgramTrie
from slotmetrics.llm.likelihood import NgramModel, score_texts
from slotmetrics.llm.packing import pack, unpack
from slotmetrics.llm.queries import language_model_scores
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

END_SYMBOL = None


def reference_scores(texts, is_training, model=NgramModel()):
    """Compute the expected row for each text from the model's recursive definition, without an automaton."""

    def extract_ngrams(text):
        tokens = [END_SYMBOL, *(text or "").encode().lower().split(), END_SYMBOL]
        return [
            tuple(tokens[max(0, stop - model.order) : stop])
            for stop in range(2, len(tokens) + 1)
        ]

    counts, context_counts = Counter(), Counter()
    for ngram in (
        ngram
        for doc_id, text in texts
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ):
        counts.update(ngram[start:] for start in range(len(ngram)))
        context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    num_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (num_tokens + vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        return (
            (counts[ngram] + context_count**model.novelty * backoff_prob)
            / (context_count + context_count**model.novelty)
            if context_count
            else backoff_prob
        )

    def score_document(doc_id, doc_ngrams):
        unigram_counts = [counts[ngram[-1:]] for ngram in doc_ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (num_tokens + 0.1 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        return (
            doc_id,
            not is_training(doc_id),
            len(doc_ngrams),
            sum(map(bool, unigram_counts)),
            num_tokens,
            base_score,
            score,
            10 ** (-score / len(doc_ngrams)),
        )

    scored_rows = sort_rows(
        score_document(doc_id, extract_ngrams(text)) for doc_id, text in texts
    )
    return [
        (*row[:5], *(pytest.approx(value, rel=1e-9) for value in row[5:]))
        for row in scored_rows
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_state_probabilities_sum_to_one(order):
    end_token, unknown_token = 0, 6
    train_tokens = np.append(
        np.random.default_rng(1).integers(0, unknown_token, 150), end_token
    )
    tokens = np.append(train_tokens, [unknown_token, end_token])
    trie = NgramTrie(tokens, end_token, order)
    nodes_by_order = (
        NgramTrie(tokens, end_token, length).longest[: len(train_tokens)]
        for length in range(1, order + 1)
    )
    counts = sum(
        np.bincount(nodes, minlength=len(trie.word)) for nodes in nodes_by_order
    )
    counts[ROOT] = len(train_tokens)
    automaton = BackoffAutomaton(trie, counts, vocabulary=unknown_token, novelty=0.7)
    for state in {ROOT, *automaton.targets, *automaton.failures[automaton.targets]}:
        _, log_probs = automaton.step(
            np.full(unknown_token + 1, state), np.arange(unknown_token + 1)
        )
        assert (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "model",
    [
        NgramModel(),
        NgramModel(1),
        NgramModel(4, 0.5, block_tokens=40, shard_tokens=900),
    ],
)
def test_scores_match_reference_on_edge_cases(spark, many_partitions, model):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n",
        "one",
        " Two\tWORDS\r\n",
        "É é x 😀",
        "</s> <s> <unk>",
        "a " * 700,
        "two words",
    ] * 2
    texts += [
        " ".join(rng.choices("aaabbcde", k=rng.randint(1, 60)))
        + f" {generate_text(seed, 2)}"
        for seed in range(80)
    ]
    rows = [*enumerate(texts), (None, "a b c"), (1000, "a b e e"), (1000, "a b e e")]
    df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {"id": lit("x"), "score": lit("y")}
    )
    scores_df = score_texts(df, col("doc_id") % 4 != 3, model)
    assert collect_rows(scores_df) == reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 3, model
    )


def test_multi_block_text_is_fully_scored_regardless_of_partitioning(spark):
    texts = list(
        enumerate(
            [generate_text(1, 60_000), generate_text(2, 30_000), generate_text(3)]
        )
    )
    df = make_documents_df(spark, texts)
    train_filter = col("doc_id") != 1
    actual = collect_rows(
        score_texts(
            df, train_filter, NgramModel(block_tokens=1000, shard_tokens=20_000)
        )
    )
    assert (
        actual
        == collect_rows(score_texts(df.coalesce(1), train_filter))
        == reference_scores(texts, lambda doc_id: doc_id != 1)
    )


def test_scores_match_reference_with_two_level_fan_out(spark):
    texts = [
        (doc_id, f"{generate_text(doc_id % 40, 30)} the same end")
        for doc_id in range(60)
    ] + [(60, None)]
    model = NgramModel(2, block_tokens=100, shard_tokens=200, fan_out=3)
    scores_df = score_texts(make_documents_df(spark, texts), col("doc_id") > 5, model)
    assert collect_rows(scores_df) == reference_scores(
        texts, lambda doc_id: doc_id > 5, model
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(make_documents_df(spark, ["some words", None]), lit(False))
    assert collect_rows(scores_df) == [
        (0, True, 3, 0, 0, 0, 0, 1),
        (1, True, 1, 0, 0, 0, 0, 1),
    ]


def test_word_order_affects_model_score_but_not_baseline(spark):
    sentence = "the cat sat on the warm mat"
    df = make_documents_df(
        spark,
        [
            sentence,
            "mat the warm on the sat cat",
            f"{sentence} today",
            f"then {sentence}",
        ],
    )
    scores_df = score_texts(df, col("doc_id") > 1)
    base_scores = collect_by_id(scores_df, "base_score")
    scores = collect_by_id(scores_df, "score")
    assert (
        scores[1] < base_scores[1] == pytest.approx(base_scores[0])
        and base_scores[0] < scores[0]
    )


def test_job_beats_baseline_on_held_out_sample_documents(spark, medium_data, sample):
    actual = language_model_scores(spark, medium_data).collect()
    texts = [(row["doc_id"], row["text"]) for row in sample("documents")]
    assert sort_rows(actual) == reference_scores(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0
    )
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline) > 0
