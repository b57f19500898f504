import math
import pickle
import random
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from slotmetrics.llm import kneser_ney, language
from slotmetrics.llm.frames import sample_per_label
from slotmetrics.llm.kneser_ney import CharacterModels, SortedHashArray, SymbolStream
from slotmetrics.llm.queries import predicted_languages
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

TRAINED_LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (lang, generate_text(seed, 5 + seed, lang))
        for lang in TRAINED_LANGUAGES
        for seed in range(100)
    ]
    labelled_rows += [
        (None, generate_text(0, 50, "west")),
        ("digits", "123"),
        ("blank", None),
    ]
    return language.train_language_identifier(
        make_df(spark, labelled_rows, "lang string, text string")
    )


def extract_ngrams(text, order):
    return np.concatenate(
        [ngrams for ngrams, _ in SymbolStream([text.encode()]).ngrams(order)]
    )


def fit(texts, order):
    ngram_counts = [
        np.unique(extract_ngrams(text, order), return_counts=True) for text in texts
    ]
    language_ids = np.concatenate(
        [np.full(len(ngrams), index) for index, (ngrams, _) in enumerate(ngram_counts)]
    )
    return CharacterModels(
        order, len(texts), language_ids, *map(np.concatenate, zip(*ngram_counts))
    )


def reference_entropy(training_text, text, order, max_ngrams=None):
    def char_ngrams(words):
        padded = "^" * (order - 2) + f" {words} "
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {order: Counter(char_ngrams(training_text))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    # Padding sorts before the word boundary, which sorts before every letter.
    ranked = sorted(
        counts[order],
        key=lambda ngram: (-counts[order][ngram], ngram.replace("^", "\0")),
    )
    pruned = set(ranked[max_ngrams:]) if max_ngrams else set()

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        count_of_counts = Counter(order_counts.values())
        discount = min(
            max(
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
                0.1,
            ),
            0.9,
        )
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = (
            0 if ngram in pruned else max(order_counts[ngram] - discount, 0)
        )
        backoff_mass = discount * len(successor_counts) + sum(
            order_counts[other] - discount
            for other in pruned
            if other[:-1] == ngram[:-1]
        )
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            successor_counts
        )

    return -sum(math.log2(probability(ngram)) for ngram in char_ngrams(text)) / len(
        char_ngrams(text)
    )


@pytest.mark.parametrize("languages_per_array", [1, 2, 4])
@pytest.mark.parametrize("order", [2, 3, 4])
def test_cross_entropy_matches_reference_kneser_ney(
    order, languages_per_array, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "LANGUAGES_PER_ARRAY", languages_per_array)
    monkeypatch.setattr(kneser_ney, "_CHARACTERS_PER_STEP", 37)
    training_texts = [generate_text(1, 150, lang) for lang in TRAINED_LANGUAGES]
    texts = [generate_text(2, 8, lang) for lang in (*TRAINED_LANGUAGES, "west")]
    actual = fit(training_texts, order).cross_entropies(
        SymbolStream([text.encode() for text in texts])
    )
    expected = [
        [
            reference_entropy(training_text, text, order)
            for training_text in training_texts
        ]
        for text in texts
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


@pytest.mark.parametrize(("order", "most"), [(2, 20), (4, 20), (4, 10_000)])
def test_pruned_ngrams_contribute_to_lower_orders_totals_and_discounts(
    spark, order, most, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "LANGUAGES_PER_ARRAY", 2)
    training_texts = [
        f"{generate_text(1, 150, lang)} quix" for lang in TRAINED_LANGUAGES
    ]
    labelled_df = make_df(
        spark, list(zip(TRAINED_LANGUAGES, training_texts)), "lang string, text string"
    )
    models = language.train_language_identifier(
        labelled_df, order=order, max_ngrams=most * len(TRAINED_LANGUAGES)
    ).models
    texts = ["quix", *(generate_text(2, 8, lang) for lang in TRAINED_LANGUAGES)]
    actual = models.cross_entropies(SymbolStream([text.encode() for text in texts]))
    expected = [
        [
            reference_entropy(training_text, text, order, most)
            for training_text in training_texts
        ]
        for text in texts
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_probabilities_sum_to_one_for_any_context():
    (models,) = fit(
        [generate_text(1, 200, lang) for lang in TRAINED_LANGUAGES], 4
    ).groups
    for ngram in extract_ngrams("thering qq oszz", 4):
        all_continuations = ngram & ~np.uint64(0xFFFF) | np.arange(
            2**16, dtype=np.uint64
        )
        np.testing.assert_allclose(
            np.exp2(-models.bits(all_continuations).astype(float)).sum(axis=0),
            1,
            rtol=1e-5,
        )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_sorted_hash_array_finds_exactly_the_stored_keys(count):
    keys = np.unique(
        np.random.default_rng(8).integers(0, 2**64, 2 * count + 9, np.uint64)
    )
    hash_array = SortedHashArray(keys[:count])
    assert (
        hash_array.keys[hash_array.find(keys[:count])].tolist() == keys[:count].tolist()
    )
    assert set(hash_array.find(keys[count:]).tolist()) == {count}


def test_accepts_trained_languages_and_rejects_unknown_language(spark, identifier):
    labels = [*TRAINED_LANGUAGES, "west"] * 50
    texts = [generate_text(1000 + index, 20, lang) for index, lang in enumerate(labels)]
    assert identifier.languages == TRAINED_LANGUAGES
    for row in language.identify_language(
        make_documents_df(spark, texts), identifier
    ).collect():
        is_trained = labels[row.doc_id] in TRAINED_LANGUAGES
        assert (
            row.lang_pred == labels[row.doc_id],
            not row.rejected,
            0.5 < row.score <= 1,
        ) == (is_trained,) * 3


def test_single_outlier_label_does_not_disable_rejection(spark):
    labelled_rows = [
        (lang, generate_text(seed, 40, lang))
        for lang in ("north", "south")
        for seed in range(40)
    ]
    labelled_rows.append(("xx", "ok thanks"))
    model = language.train_language_identifier(
        make_df(spark, labelled_rows, "lang string, text string")
    )
    predictions_df = language.identify_language(
        make_documents_df(
            spark, [generate_text(1, 30, "east"), "漢字" * 20, generate_text(99, 30)]
        ),
        model,
    )
    assert collect_by_id(predictions_df, "rejected") == {0: True, 1: True, 2: False}


def test_oversized_model_raises_instead_of_pruning(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_NGRAMS", 100)
    with pytest.raises(ValueError, match="too many"):
        language.train_language_identifier(
            make_df(spark, [("north", generate_text(1))], "lang string, text string")
        )


def test_handles_edge_case_texts(spark, identifier):
    texts = [
        None,
        "",
        "12 + 3 😀 ²",
        "\u0301",
        generate_text(1, 200_000).upper(),
        (None, generate_text(2, 9, "east")),
        "𐌰𐌱𐌲 漢字",
    ]
    predictions_df = language.identify_language(
        with_conflicting_columns(make_documents_df(spark, texts)), identifier
    )
    assert preserves_conflicting_columns(predictions_df)
    assert (
        collect_rows(
            predictions_df.filter("doc_id < 4"), "lang_pred", "score", "rejected"
        )
        == [("und", 0, True)] * 4
    )
    assert collect_rows(
        predictions_df.filter("not rejected"), "doc_id", "lang_pred"
    ) == [(None, "east"), (4, "north")]
    assert collect_by_id(predictions_df, "lang_pred")[6] in TRAINED_LANGUAGES


def test_handles_tiny_and_empty_training_sets(spark):
    labelled_df = make_df(
        spark, [("b", "same"), ("a", "same"), ("a", "same")], "lang string, text string"
    )
    documents_df = make_documents_df(spark, ["same", None])
    tied_model, untrained_model = (
        language.train_language_identifier(df)
        for df in (labelled_df, labelled_df.limit(0))
    )
    assert collect_rows(
        language.identify_language(documents_df, tied_model), "lang_pred", "score"
    ) == [("a", 0.5), ("und", 0)]
    undetermined_df = language.identify_language(documents_df, untrained_model)
    assert collect_rows(undetermined_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]


@pytest.mark.parametrize("per_label", [1, 20, 500])
def test_duplicates_and_blank_texts_do_not_reduce_sample_size(spark, per_label):
    texts = [generate_text(seed, 8) for seed in range(200)]
    clean_sample, noisy_sample = (
        collect_rows(
            sample_per_label(
                make_df(
                    spark,
                    [("north", text) for text in corpus],
                    "label string, text string",
                ),
                per_label,
            )
        )
        for corpus in (texts, texts + [texts[0], "", None] * 2000)
    )
    assert noisy_sample == clean_sample and len(clean_sample) == min(per_label, 200)


def test_sample_excludes_texts_without_letters(spark):
    texts = [generate_text(seed, 8) for seed in range(10)] + [
        str(number) for number in range(2000)
    ]
    labelled_df = make_df(
        spark, [("north", text) for text in texts], "lang string, text string"
    )
    model = language.train_language_identifier(labelled_df, max_documents=10)
    assert model.languages == ("north",) and np.isfinite(model.thresholds).all()


def test_classifies_sixty_languages_with_bounded_model_size(spark):
    def make_labelled_df(seeds):
        # Each synthetic language encodes the same words with a different permutation of the alphabet.
        alphabets = (
            "".join(random.Random(index).sample(ascii_lowercase, 26))
            for index in range(60)
        )
        translation_tables = {
            alphabet: str.maketrans(ascii_lowercase, alphabet) for alphabet in alphabets
        }
        labelled_rows = [
            (lang, generate_text(seed, 40).translate(table))
            for lang, table in translation_tables.items()
            for seed in seeds
        ]
        return make_df(spark, labelled_rows, "lang string, text string")

    training_df = make_labelled_df(range(20))
    full_model, pruned_model = (
        language.train_language_identifier(training_df, max_ngrams=limit)
        for limit in (None, 12_000)
    )
    assert len(pickle.dumps(pruned_model)) < 0.6 * len(pickle.dumps(full_model))
    for model in (full_model, pruned_model):
        predictions_df = language.identify_language(make_labelled_df([100, 101]), model)
        assert predictions_df.filter("lang_pred = lang and not rejected").count() == 120


def test_job_is_accurate_without_leaking_held_out_labels(
    spark, medium_data, sample, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    predictions = collect_rows(predicted_languages(spark, medium_data))
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 250

    def mask_held_out_label(row):
        return (
            row["doc_id"],
            row["text"],
            "xx" if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 else row["lang"],
        )

    corpus_dir = write_corpus(
        tmp_path, documents=map(mask_held_out_label, sample("documents"))
    )
    assert collect_rows(predicted_languages(spark, corpus_dir)) == predictions
