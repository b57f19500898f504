"""Format conversations as training windows that fit a token budget.

Windows are spans of whole turns, selected using prefix sums of token counts. Every window repeats the conversation's
system turn and a short history, and its loss mask covers only the target turns that are new in that window.

Turns are shuffled once, by conversation. For very long conversations, turns are first numbered and their tokens
counted in parallel. The counts alone determine the window boundaries, and the conversation is split into sections at
those boundaries, each with a copy of the context it needs. No task therefore holds more than one section of text,
and the windows are the same as without splitting.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from slotmetrics.llm.batches import map_rows, make_text_udf
from slotmetrics.llm.chat_template import ChatTemplate, unescape
from slotmetrics.llm.frames import look_up
from slotmetrics.llm.tokens import count_tokens
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import add_row_numbers
from slotmetrics.sources.storage import materialize

_WINDOW_SCHEMA = (
    "first_turn bigint, new_turns int, repeated_turns int, is_last boolean, n_tokens int, over_budget boolean, "
    "text string, loss_spans array<struct<start: int, end: int>>"
)
_DIGEST_SCHEMA = (
    "n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint, "
    "n_windows: bigint, max_tokens: bigint"
)
_MAX_BUFFERED_WINDOWS = 256
# Turns are joined to sections by block of consecutive turns. The system turn is in every section, so has its own block.
_SYSTEM_BLOCK = -1


@dataclass(frozen=True)
class ChatFormat:
    """Settings for splitting conversations into windows.

    A window has at most ``budget`` tokens, of which ``history_tokens`` may repeat up to ``history_turns`` turns.
    A task formats about ``section_turns`` turns of a long conversation at once; this does not affect the output.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024
    system_role: str = "system"
    target_role: str = "assistant"
    template: ChatTemplate = ChatTemplate()

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns or self.section_turns < 2:
            raise ValueError(
                "a section must have two turns or more, and be longer than the history"
            )


def format_conversations(
    turns: DataFrame, tokenizer: tiktoken.Encoding, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Return one row per window from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    A window's ``text`` contains ``repeated_turns`` of context, then ``new_turns`` starting at position ``first_turn``.
    Its ``loss_spans`` are code point offsets covering the bodies of new target turns. Turns are never truncated: one
    that does not fit alongside the system turn gets its own window, flagged ``over_budget``.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation. Only the first turn
    can be the system turn.
    """
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_windows(rows: Iterator[dict]) -> Iterator[dict]:
        for _, section in groupby(rows, itemgetter("conv_id", "section")):
            yield from _build_windows(list(section), tokenizer_bc.value, config)

    cleaned = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    partitioned = _assign_sections(cleaned, tokenizer_bc, config).repartition(
        "conv_id", "section"
    )
    partitioned = partitioned.sortWithinPartitions(
        "conv_id", "section", *_turn_order()
    ).drop("turn")
    return map_rows(
        partitioned,
        pack_windows,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse windows and compute per-conversation digests of the turns and of the unescaped text under the loss mask.

    Short conversations whose windows are contiguous within a partition are hashed map-side. The rest are shuffled,
    sorted and streamed, because a digest must consume its bytes in order.
    """

    def digest_complete(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            while buffer := list(islice(group, _MAX_BUFFERED_WINDOWS)):
                ends = [window["first_turn"] + window["new_turns"] for window in buffer]
                if buffer[-1]["is_last"] and [
                    window["first_turn"] for window in buffer
                ] == [0, *ends[:-1]]:
                    yield {
                        "conv_id": conv_id,
                        "digests": _compute_digests(buffer, template),
                    }
                else:
                    yield from (
                        {"conv_id": conv_id, "window": window} for window in buffer
                    )

    def digest_remaining(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digests), group in groupby(
            rows, itemgetter("conv_id", "digests")
        ):
            values = (
                tuple(digests.values())
                if digests
                else _compute_digests(map(itemgetter("window"), group), template)
            )
            yield {"conv_id": conv_id, "digests": values}

    schema = f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, digests struct<{_DIGEST_SCHEMA}>"
    partial = map_rows(
        windows, digest_complete, f"{schema}, window struct<{_WINDOW_SCHEMA}>"
    )
    partitioned = partial.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return map_rows(partitioned, digest_remaining, schema).select(
        "conv_id", "digests.*"
    )


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_sections(
    turns: DataFrame, tokenizer_bc: Broadcast, config: ChatFormat
) -> DataFrame:
    """Tag each turn with its ``section`` start position. Turns copied to later sections are flagged ``is_context``."""
    conv_id = col("conv_id")
    section_size = config.section_turns
    unsplit_cols = {
        "section": expr("0L"),
        "is_context": lit(False),
        "ends_here": lit(True),
    }
    long_lengths = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > section_size)
    )
    if long_lengths.isEmpty():
        return turns.withColumns(unsplit_cols)

    with_length = look_up(turns, conv_id, long_lengths, "length")
    numbered = add_row_numbers(
        with_length.filter(col("length").isNotNull()), [conv_id, *_turn_order()]
    )
    numbered = look_up(
        numbered, conv_id, numbered.groupBy("conv_id").agg(F.min("pos")), "first"
    )
    numbered = numbered.withColumn("position", col("pos") - col("first"))
    position = col("position")
    start = col("start")
    end = col("end")
    is_system = (position == 0) & (col("role") == config.system_role)
    numbered = numbered.withColumns(
        {"is_system": is_system, "block": floor(position / section_size)}
    )

    block = when(col("is_system"), _SYSTEM_BLOCK).otherwise(col("block")).alias("block")
    bounds = _section_bounds(numbered, tokenizer_bc, config)
    bounds = bounds.select(struct("conv_id", "block").alias("place"), start, end)
    long_turns = join_lookup(
        numbered.withColumn("place", struct("conv_id", block)), bounds, ["place"]
    )
    long_turns = long_turns.filter(
        col("is_system") | position.between(start - config.history_turns, end - 1)
    )
    long_turns = long_turns.select(
        *turns.columns, start, position < start, end == col("length")
    )
    return (
        with_length.filter(col("length").isNull())
        .select(turns.columns)
        .withColumns(unsplit_cols)
        .union(long_turns)
    )


def _section_bounds(
    numbered: DataFrame, tokenizer_bc: Broadcast, config: ChatFormat
) -> DataFrame:
    """Return the ``start`` and ``end`` of each section, with one row for each ``block`` of turns the section needs.

    Each window boundary depends on all earlier ones, so a conversation's token counts are streamed in order, one row
    per block.
    """

    def count_turn_tokens(texts: pa.Array, roles: pa.Array) -> pa.Array:
        rendered = map(config.template.render, roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [count_tokens(tokenizer_bc.value, text) for text, _, _ in rendered],
            pa.int64(),
        )

    def compute_bounds(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, blocks in groupby(rows, itemgetter("conv_id")):
            for start, end in _split_sections(blocks, config):
                first, last = (
                    turn // config.section_turns
                    for turn in (max(start - config.history_turns, 0), end - 1)
                )
                for block in (_SYSTEM_BLOCK, *range(first, last + 1)):
                    yield {
                        "conv_id": conv_id,
                        "block": block,
                        "start": start,
                        "end": end,
                    }

    with_counts = numbered.withColumn(
        "tokens", make_text_udf(count_turn_tokens, "bigint")("text", "role")
    )
    ordered_counts = sort_array(collect_list(struct("position", "tokens")))[
        "tokens"
    ].alias("tokens")
    blocks = with_counts.groupBy("conv_id", "block").agg(
        ordered_counts, bool_or("is_system").alias("has_system")
    )
    id_type = numbered.schema["conv_id"].dataType.simpleString()
    partitioned = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return map_rows(
        partitioned,
        compute_bounds,
        f"conv_id {id_type}, block bigint, start bigint, end bigint",
    )


def _split_sections(
    blocks: Iterator[dict], config: ChatFormat
) -> Iterator[tuple[int, int]]:
    """Yield a conversation's section bounds, splitting at the start of the last window after each block is read."""
    first_block = next(blocks)
    n_system = int(first_block["has_system"])
    token_counts = first_block["tokens"]
    n_context = 0
    start = 0
    for block in blocks:
        token_counts = token_counts + block["tokens"]
        *_, (_, last_start, _) = _window_spans(
            list(accumulate(token_counts, initial=0)), n_system, n_context, config
        )
        if last_start - n_context >= config.section_turns:
            yield start, start + last_start - n_context
            start += last_start - n_context
            token_counts = (
                token_counts[:n_system]
                + token_counts[last_start - config.history_turns :]
            )
            n_context = n_system + config.history_turns
    yield start, start + len(token_counts) - n_context


def _build_windows(
    section: list[dict], tokenizer: tiktoken.Encoding, config: ChatFormat
) -> Iterator[dict]:
    head = section[0]
    n_context = sum(turn["is_context"] for turn in section)
    has_first_turn = head["section"] == 0 or n_context > config.history_turns
    n_system = int(has_first_turn and head["role"] == config.system_role)
    rendered = [config.template.render(turn["role"], turn["text"]) for turn in section]
    prefix_sums = list(
        accumulate(
            (count_tokens(tokenizer, text) for text, _, _ in rendered), initial=0
        )
    )

    for history_start, start, end in _window_spans(
        prefix_sums, n_system, n_context, config
    ):
        turn_indices = [*range(min(n_system, start)), *range(history_start, end)]
        offsets = accumulate(
            (len(rendered[turn][0]) for turn in turn_indices), initial=0
        )
        n_tokens = sum(
            prefix_sums[turn + 1] - prefix_sums[turn] for turn in turn_indices
        )
        yield {
            "conv_id": head["conv_id"],
            "first_turn": head["section"] + start - n_context,
            "new_turns": end - start,
            "repeated_turns": len(turn_indices) - (end - start),
            "is_last": head["ends_here"] and end == len(section),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > config.budget,
            "text": "".join(rendered[turn][0] for turn in turn_indices),
            "loss_spans": [
                (offset + rendered[turn][1], offset + rendered[turn][2])
                for turn, offset in zip(turn_indices, offsets)
                if turn >= start and section[turn]["role"] == config.target_role
            ],
        }


def _window_spans(
    prefix_sums: list[int], n_system: int, start: int, config: ChatFormat
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's history start and the start and end of its new turns, given token count prefix sums."""
    budget = config.budget - prefix_sums[n_system]
    n_turns = len(prefix_sums) - 1
    while start < n_turns:
        first = max(start, n_system)
        min_end = min(first + 1, n_turns)
        # History can only use the budget remaining after the first new turn.
        history_budget = min(
            config.history_tokens, budget - (prefix_sums[min_end] - prefix_sums[first])
        )
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[first] - history_budget,
            max(first - config.history_turns, n_system),
            first,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1, min_end
        )
        yield min(history_start, start), start, end
        start = end


def _compute_digests(windows: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = max_tokens = 0
    for window in windows:
        for role, text in islice(
            template.parse(window["text"]), window["repeated_turns"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
        max_tokens = max(max_tokens, window["n_tokens"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
        max_tokens,
    )
