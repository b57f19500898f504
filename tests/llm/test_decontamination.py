import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotmetrics.llm.automaton import SuffixAutomaton
from slotmetrics.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    remove_contamination,
)
from slotmetrics.llm.queries import benchmark_contamination
from slotmetrics.llm.tables import CORPUS_TABLES
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

token_sequences = st.lists(st.integers(0, 2), max_size=14)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_findings(texts, items, window=10, coverage=1.0):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        length = min(window, math.ceil(coverage * len(words)))
        for start in range(len(words) - length + bool(words)):
            item_ids_by_ngram[tuple(words[start : start + length])].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        spans = (
            range(start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        hits = {
            span: item_ids_by_ngram[ngram]
            for span in spans
            if (ngram := tuple(words[span.start : span.stop])) in item_ids_by_ngram
        }
        yield len(words), len(set().union(*hits)), sorted(set().union(*hits.values()))


def make_benchmark_df(spark, items):
    return make_df(spark, items, CORPUS_TABLES["benchmark"])


@given(
    st.lists(st.tuples(token_sequences, st.integers(1, 5)), max_size=6),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_reports_all_matching_windows_and_items(items, words):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [window for _, window in items]
    )
    actual = {
        (start, end, item_index)
        for start, end, match_id in automaton.matches(words)
        for item_index in automaton.owners(match_id)
    }
    assert actual == {
        (start, start + window, item_index)
        for item_index, (item, window) in enumerate(items)
        for start in range(len(words) - window + 1)
        if any(
            item[offset : offset + window] == words[start : start + window]
            for offset in range(len(item))
        )
    }


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(),
        DecontaminationConfig(6, 0.7),
        DecontaminationConfig(automaton_bytes=300),
        DecontaminationConfig(automaton_bytes=300, pass_bytes=9000),
    ],
)
def test_findings_match_brute_force_search(spark, limits):
    rng = random.Random(10)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "É", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [(item_id, random_text(rng.randint(4, 25))) for item_id in range(20)] + [
        (20, None),
        (21, "?!"),
    ]
    items += [items[0], (100, items[1][1])]
    texts = [
        random_text(50)
        + rng.choice(items[:20])[1][rng.randint(0, 9) :]
        + random_text(5)
        for _ in range(200)
    ] + [None, ""]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), limits
    ).orderBy("doc_id")
    expected = reference_findings(texts, items, limits.window, limits.coverage)
    assert result_df.select("n_words", "n_hit", "items").collect() == list(expected)


def test_multiple_automata_scan_documents_once(spark):
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(40)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = make_documents_df(spark, items).mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    result_df = find_contamination(
        documents_df,
        make_benchmark_df(spark, items),
        DecontaminationConfig(automaton_bytes=200),
    )
    assert collect_rows(result_df, "doc_id", "items") == [
        (item_id, [str(item_id)]) for item_id, _ in items
    ]
    assert rows_read.value == len(items)


def test_removes_contaminated_passages_and_preserves_other_data(spark):
    item = generate_text(1, 30, "south")
    long_text = generate_text(2, 300_000)
    texts = [
        f"😀 {long_text}, {item}! {long_text}",
        f"Answer: {item}",
        "clean",
        None,
        "",
        (None, "clean"),
        (2, "clean"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts))
    cleaned_df = remove_contamination(
        documents_df, with_conflicting_columns(make_benchmark_df(spark, [(None, item)]))
    )
    expected = [
        (None, "clean"),
        (0, f"😀 {long_text}, […]! {long_text}"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]
    assert collect_rows(cleaned_df, "doc_id", "text") == expected
    assert cleaned_df.columns == documents_df.columns and preserves_conflicting_columns(
        cleaned_df
    )


def test_removal_does_not_create_new_matches(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "a b"), (2, "x y")])
    cleaned_df = remove_contamination(
        make_documents_df(spark, ["one two a x y b"]), benchmark_df
    )
    assert collect_rows(
        find_contamination(cleaned_df, benchmark_df), "text", "n_hit"
    ) == [("one two a […] b", 0)]


def test_empty_benchmark_has_no_matches(spark):
    assert collect_rows(
        find_contamination(
            make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_job_matches_reference_on_sample_documents(spark, medium_data, sample):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in sample("documents"))
    )
    findings = reference_findings(
        texts, [tuple(row.values()) for row in sample("benchmark")]
    )
    assert collect_rows(benchmark_contamination(spark, medium_data)) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, items) in zip(doc_ids, findings)
    ]
