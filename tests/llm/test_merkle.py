import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, when

from slotmetrics.llm import merkle
from slotmetrics.llm.neighbours import with_next_text
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LINES = [f"{generate_text(line, 6, 'south')} 😀\n" for line in range(400)]


def compare(spark, pairs):
    df = make_df(
        spark,
        [(idx, *pair) for idx, pair in enumerate(pairs)],
        "place int, old string, new string",
    )
    trees = merkle.merkle_tree(col("old")), merkle.merkle_tree(col("new"))
    return [
        result
        for _, result in sorted(
            df.select("place", merkle.compare_trees(*trees)).collect()
        )
    ]


def test_root_hashes_match_only_for_equal_texts(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\n",
        "a\n\n",
        "a\n \n",
        "a\r\n",
        "a\nb",
        "b\na",
        "ab",
    ]
    texts += ["x" * 2_000_000, "x\n" * 200_000]
    roots = collect_by_id(
        merkle.fingerprint_documents(make_documents_df(spark, texts)), "fingerprint"
    )
    assert (
        len(set(roots.values()))
        == len({(text or "", roots[doc_id]) for doc_id, text in enumerate(texts)})
        == 12
    )


def test_inserted_paragraph_changes_one_section_digest(spark):
    edited_lines = LINES[:200] + ["new\n"] + LINES[200:]
    trees = collect_by_id(
        merkle.fingerprint_documents(
            make_documents_df(spark, ["".join(LINES), "".join(edited_lines)])
        ),
        "tree",
    )
    assert len(trees[0].section_digests) > 20
    assert len(set(trees[0].section_digests) - set(trees[1].section_digests)) == 1


def test_blank_line_ends_section(spark):
    tree = collect_by_id(
        merkle.fingerprint_documents(make_documents_df(spark, ["é\n\nb\r\n\r\nc. d"])),
        "tree",
    )[0]
    assert (tree.section_ends, tree.paragraph_ends, tree.sentence_ends) == (
        [1, 2, 3],
        [1, 2, 4],
        [3, 8, 11, 12],
    )


def test_diff_reports_removed_and_added_spans(spark):
    old = "".join(LINES)
    new = "".join(LINES[:50] + ["changed\n"] + LINES[51:300] + LINES[302:])
    (result,) = compare(spark, [(old, new)])
    assert [old[start:end] for start, end in result.removed] == [
        LINES[50],
        LINES[300] + LINES[301],
    ]
    assert [new[start:end] for start, end in result.added] == ["changed\n"]


@pytest.mark.parametrize("stop", [". ", "?! ", "。"])
def test_diff_narrows_paragraph_edit_to_sentence(spark, stop):
    old, new = (
        stop.join(["one 😀", middle, "three", "four"]) for middle in ("two", "other")
    )
    (result,) = compare(spark, [(old, new)])
    assert [old[start:end] for start, end in result.removed] == [f"two{stop}"]
    assert [new[start:end] for start, end in result.added] == [f"other{stop}"]


def test_diff_handles_null_trees_and_invalid_utf8(spark):
    old, new = (
        merkle.merkle_tree(lit(text).cast("string"))
        for text in (b"a. \xfe", b"a. \xff")
    )
    trees_df = spark.range(0, 2, 1, 1).select(
        when(col("id") == 1, old).alias("old"), new.alias("new")
    )
    actual = [
        result
        for (result,) in trees_df.select(merkle.compare_trees("old", "new")).collect()
    ]
    assert actual == [None, (False, 0.75, [(3, 4)], [(3, 4)])]


@pytest.mark.parametrize("leaves", [LINES[:12], LINES[:3] + ["One. ", "Two! ", "三。"]])
def test_similarity_matches_flat_leaf_comparison(spark, leaves):
    rng = random.Random(5)
    pairs = [
        [rng.choices(leaves, k=rng.randint(1, 40)) for _ in range(2)]
        for _ in range(300)
    ]
    for (old, new), result in zip(
        pairs, compare(spark, [map("".join, pair) for pair in pairs])
    ):
        shared_chars = sum(map(len, (Counter(old) & Counter(new)).elements()))
        assert result.likeness == pytest.approx(
            2 * shared_chars / len("".join(old + new))
        )


def test_diff_handles_empty_equal_and_reordered_texts(spark):
    results = compare(
        spark, [(None, ""), ("", "a"), ("a\nb\n", "a\nb\n"), ("a\nb\n", "b\na\n")]
    )
    assert [result[:2] for result in results] == [
        (True, 1),
        (False, 0),
        (True, 1),
        (False, 1),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    assert preserves_conflicting_columns(
        merkle.fingerprint_documents(
            with_conflicting_columns(make_documents_df(spark, [(None, "a")]))
        )
    )
    assert merkle.fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_root_hash_matches_reference_tree(spark):
    def hash_node(tag, *children):
        return sha256(bytes([tag]) + b"".join(children)).digest()

    rng = random.Random(2)
    text = ""
    section_digests = []
    paragraph_digests = []
    for line_idx in range(200):
        sentences = [
            f"{generate_text((line_idx, sentence_idx), 4, 'south')}. "
            for sentence_idx in range(rng.randint(1, 4))
        ]
        sentences[-1] += rng.choice(["\n", "\n", "\n\n"]) if line_idx < 199 else "\n\n"
        text += "".join(sentences)
        paragraph_digests.append(
            hash_node(
                1, *(hash_node(0, sentence.encode())[:16] for sentence in sentences)
            )[:16]
        )
        if text.endswith("\n\n") or paragraph_digests[-1][0] % 8 == 0:
            section_digests = [*section_digests, hash_node(2, *paragraph_digests)[:16]]
            paragraph_digests = []
    assert (
        merkle.fingerprint_documents(make_documents_df(spark, [text]))
        .first()
        .fingerprint
        == hash_node(3, *section_digests).hex()
    )


def test_compares_adjacent_documents_with_null_and_duplicate_ids(spark):
    texts = [(None, "a"), (None, "b"), (0, None), (0, "c")]
    texts += [(i // 2, f"Same. {i:03}") for i in range(2, 90)]
    paired_df = with_next_text(
        with_conflicting_columns(make_documents_df(spark, texts[::-1]))
    )
    next_texts = [text or "" for _, text in texts[1:] + texts[2:3]]
    assert collect_rows(paired_df) == [
        (doc_id, text or "", next_text)
        for (doc_id, text), next_text in zip(texts, next_texts)
    ]
    comparison = merkle.compare_texts(
        paired_df.filter("text = 'Same. 002'"), "text", ["next_text"]
    ).first()
    assert comparison.next_text.edits == (
        False,
        pytest.approx(2 / 3),
        [(6, 9)],
        [(6, 9)],
    )
    assert len(comparison.text) == len(comparison.next_text.root) == 64
