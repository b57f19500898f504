"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotmetrics.llm.chat import ChatFormat, conversation_digests, format_conversations
from slotmetrics.llm.chat_template import ChatTemplate
from slotmetrics.llm.tables import CORPUS_TABLES
from slotmetrics.llm.tokens import count_tokens, load_tokenizer
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

TEXT_FRAGMENTS = [
    "#",
    "### ",
    "</turn>",
    "</turn",
    "\\",
    ":\n",
    ":",
    "\n",
    "assistant",
    "😀",
    " ",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def table(spark, turns):
    return make_df(spark, turns, CORPUS_TABLES["conversations"])


def make_conversation(conv_id, length):
    roles = ["system"] + ["user", "assistant"] * length
    return [
        (conv_id, 3 * turn, roles[turn], generate_text(turn, 1 + turn * 7 % 12))
        for turn in range(length)
    ]


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, rows in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        digests[conv_id] = (
            len(rows),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def collect_digests(windows_df):
    rows = conversation_digests(windows_df).collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: row[1:5] for row in rows}


@given(st.lists(st.tuples(edge_case_texts, edge_case_texts)))
def test_template_round_trips_arbitrary_turns(turns):
    template = ChatTemplate()
    formatted = "".join(template.render(*turn)[0] for turn in turns)
    assert list(template.parse(formatted)) == turns
    assert formatted.count("### ") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize(
    "marks", [{"closing": "##"}, {"opening": "\\n"}, {"separator": ":"}]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)


@pytest.mark.parametrize("section_turns", [1024, 7])
def test_windows_fit_budget_and_include_system_turn_and_history(
    spark, tokenizer, many_partitions, section_turns
):
    layout = ChatFormat(
        budget=160, history_turns=2, history_tokens=60, section_turns=section_turns
    )
    turns = make_conversation(1, 60)
    messages = [turn[2:] for turn in turns]

    def total_tokens(selected_turns):
        return sum(
            count_tokens(tokenizer, layout.template.render(*turn)[0])
            for turn in selected_turns
        )

    windows = (
        format_conversations(table(spark, turns), tokenizer, layout)
        .orderBy("first_turn")
        .collect()
    )
    start = 0
    for window in windows:
        end, history_len = start + window.new_turns, max(window.repeated_turns - 1, 0)
        expected_turns = messages[: min(start, 1)] + messages[start - history_len : end]
        assert (window.first_turn, list(layout.template.parse(window.text))) == (
            start,
            expected_turns,
        )
        assert (
            window.n_tokens
            == len(tokenizer.encode_ordinary(window.text))
            <= layout.budget
        )
        assert (
            history_len
            == max(
                count
                for count in range(3)
                if total_tokens(messages[start - count : start]) <= 60
            )
            or start == 0
        )
        assert (
            end == 60 or total_tokens([*expected_turns, messages[end]]) > layout.budget
        )
        targets = [text for role, text in messages[start:end] if role == "assistant"]
        assert [
            window.text[span.start : span.end] for span in window.loss_spans
        ] == targets
        start = end
    assert (start, [window.is_last for window in windows].index(True)) == (
        60,
        len(windows) - 1,
    )


@pytest.mark.parametrize("budget", [70, 400, 32_768])
def test_windows_are_independent_of_section_size(spark, tokenizer, budget):
    turns_df = table(
        spark, make_conversation(1, 1030) + make_conversation(None, 90)[1:]
    )
    unsplit_df, split_df = (
        format_conversations(
            turns_df, tokenizer, ChatFormat(budget, section_turns=size)
        )
        for size in (5000, 3)
    )
    assert collect_rows(split_df) == collect_rows(unsplit_df)


def test_token_count_is_exact_for_long_texts(tokenizer):
    texts = ["hello " * 100_000, "漢字，かな。" * 50_000]
    assert [count_tokens(tokenizer, text) for text in texts] == [
        100_001,
        len(tokenizer.encode_ordinary(texts[1])),
    ]


def test_over_budget_turn_is_not_split(spark, tokenizer):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    turns += [(1, 2, "assistant", "x" * 1_500_000), (1, 3, "user", "")]
    windows_df = format_conversations(table(spark, turns), tokenizer)
    actual = sorted(
        windows_df.select(
            "first_turn", "new_turns", "repeated_turns", "over_budget"
        ).collect()
    )
    assert actual == [(0, 2, 0, False), (2, 1, 1, True), (3, 1, 1, False)]
    assert collect_digests(windows_df) == reference_digests(turns)


@pytest.mark.parametrize(
    "layout", [ChatFormat(), ChatFormat(40, 1, 30, 3), ChatFormat(1, 0, 0, 2)]
)
def test_edge_case_rows_round_trip(spark, tokenizer, many_partitions, layout):
    rng = random.Random(3)
    roles = ["system", "user", "assistant", "assistant", None, "### a:\n"]
    turns = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [None, ""] * 5
        + ["".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(120)]
    ]
    turns += turns[:20] + make_conversation(99, 700) + [(100, 0, "system", "alone")]
    windows_df = format_conversations(
        with_conflicting_columns(table(spark, turns)), tokenizer, layout
    )
    assert (
        collect_digests(windows_df)
        == collect_digests(windows_df.repartition(5))
        == reference_digests(turns)
    )


def test_empty_input_returns_no_windows(spark, tokenizer):
    assert collect_digests(format_conversations(table(spark, []), tokenizer)) == {}
