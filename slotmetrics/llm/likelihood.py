"""Text scoring with a word n-gram language model trained on the corpus itself, at any scale.

N-grams are never pruned or sampled, so the model grows with the corpus and stays distributed:

1. Texts are read once and packed into blocks of about a million tokens.
2. For each n-gram length, every block counts its distinct n-grams in its training texts and receives their global
   counts across all blocks.
3. Each block uses the global counts to build and traverse the part of the backoff automaton reachable from its texts.

N-grams are identified by 64-bit hashes. With a billion distinct n-grams, the probability of any collision is 3%.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from slotmetrics.llm.backoff_automaton import BackoffAutomaton, NgramTrie
from slotmetrics.llm.batches import slice_by_bytes, set_default_batch_size
from slotmetrics.llm.frames import eager_shuffle_cleanup
from slotmetrics.llm.packing import pack, unpack
from slotmetrics.llm.shared_counts import aggregate_global_counts, decode_totals
from slotmetrics.sources.storage import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
_SERIAL_BITS = 33


@dataclass(frozen=True)
class NgramModel:
    """Configuration for a model of n-grams up to ``order`` tokens. Higher ``novelty`` favours shorter contexts.

    The baseline is a unigram model with additive smoothing of ``base_count``. A block holds about ``block_tokens``
    tokens, a shard aggregates the n-grams of ``shard_tokens`` tokens, and a task writes to at most ``fan_out`` other
    tasks. These three settings bound per-task memory and overhead, and do not affect the result.
    """

    order: int = 3
    novelty: float = 0.85
    base_count: float = 0.1
    block_tokens: int = 1 << 20
    shard_tokens: int = 1 << 21
    fan_out: int = 1024

    def __post_init__(self):
        if (
            min(self.order, self.block_tokens, self.shard_tokens) < 1
            or self.base_count <= 0
            or self.fan_out < 2
        ):
            raise ValueError(
                "the order, the sizes and base_count must be positive, and fan_out at least 2"
            )
        if not 0 <= self.novelty <= 1:
            raise ValueError("novelty must lie between 0 and 1")


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    model: NgramModel = NgramModel(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the log10 probability of its text (``score``) and its per-token ``perplexity``.

    The model is trained on rows where ``learn_from`` is true; the rest are marked ``held_out``. To score a corpus
    against a reference corpus, pass their union. The output also includes ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (the size of the training set) and ``base_score`` (the unigram baseline).

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended, so a null or blank
    text has one token. Duplicate rows are counted and returned once per occurrence, and ids may be null. With no
    training rows, every score is 0. A text that exceeds the block size gets a larger block. Other columns are ignored.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(
        col(doc_id).alias("id"),
        learn_from.eqNullSafe(True).alias("learns"),
        _append_end_token(text),
    )
    blocks = materialize(_build_token_blocks(rows, id_type, model.block_tokens))
    partition_id = shiftright("serial", _SERIAL_BITS)
    row_index = col("serial") % (1 << _SERIAL_BITS)
    stats = blocks.agg(
        F.sum("n_tokens"), F.sum("train_tokens"), count("*"), F.max(partition_id) + 1
    ).first()
    n_tokens, train_tokens, n_blocks, n_partitions = (value or 0 for value in stats)
    # Assign nearly contiguous block ids so that the blocks can later be repartitioned one per task.
    blocks = blocks.withColumn(
        "sender", (row_index * n_partitions + partition_id).cast("int")
    )

    def compute_global_counts(length: int) -> DataFrame:
        n_shards = max(1, math.ceil(n_tokens / model.shard_tokens))
        counts_df = aggregate_global_counts(
            blocks.drop("ids"),
            partial(_count_ngrams, length=length),
            n_shards,
            model.fan_out,
        )
        return counts_df.withColumn("length", lit(length))

    with eager_shuffle_cleanup(documents.sparkSession):
        counts_by_length = list(map(compute_global_counts, range(1, model.order + 1)))
    vocab_size = counts_by_length[0].agg(F.sum("n_counted")).first()[0] or 0

    def score(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _score_block(block, global_counts, model, train_tokens, vocab_size)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(max(n_blocks, 1), "sender").groupBy("sender")

    base_schema = f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    cogrouped = group_by_block(blocks).cogroup(
        group_by_block(reduce(DataFrame.union, counts_by_length))
    )
    scored = cogrouped.applyInArrow(
        score, f"{base_schema}, base_score double, score double"
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _append_end_token(text: str) -> Column:
    """Append a space to the text, so that splitting yields a trailing empty word that serves as the end token."""
    return concat(coalesce(text, lit("")), lit(" ")).alias("text")


def _build_token_blocks(rows: DataFrame, id_type: str, block_tokens: int) -> DataFrame:
    """Return one row per block of texts, with dictionary-encoded ``tokens`` and the hash of each distinct word."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], block_tokens // 4 + 1)
        ):
            words = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(pc.ascii_lower(chunk["text"]))
            )
            buffer.append(chunk.drop_columns("text").append_column("words", words))
            buffered_tokens += len(words.values)
            if buffered_tokens >= block_tokens:
                yield _encode_block(pa.Table.from_batches(buffer))
                buffer, buffered_tokens = [], 0
        if buffer:
            yield _encode_block(pa.Table.from_batches(buffer))

    set_default_batch_size(rows.sparkSession)
    base_schema = (
        f"ids array<{id_type}>, learns array<boolean>, tokens binary, word_keys binary"
    )
    blocks = rows.mapInArrow(
        build_blocks, f"{base_schema}, n_tokens bigint, train_tokens bigint"
    )
    return blocks.withColumn("serial", monotonically_increasing_id())


def _encode_block(texts: pa.Table) -> pa.RecordBatch:
    encoded = pc.list_flatten(texts["words"]).combine_chunks().dictionary_encode()
    word_keys = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    offsets = [0, len(texts)]
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays(offsets, texts["id"].combine_chunks()),
            "learns": pa.ListArray.from_arrays(
                offsets, texts["learns"].combine_chunks()
            ),
            "tokens": [pack(encoded.indices.to_numpy())],
            "word_keys": [pack(word_keys)],
            "n_tokens": [len(encoded)],
            "train_tokens": [
                pc.sum(
                    pc.list_value_length(texts["words"]).filter(texts["learns"])
                ).as_py()
                or 0
            ],
        }
    )


def _decode_block(
    packed: bytes, order: int
) -> tuple[np.ndarray, np.ndarray, NgramTrie]:
    """Return a block's token ids, the token count of each text, and the block's n-gram trie."""
    tokens = unpack(packed).view(np.int64)
    end_token = int(tokens[-1])
    return (
        tokens,
        np.diff(np.flatnonzero(tokens == end_token), prepend=-1),
        NgramTrie(tokens, end_token, order),
    )


def _count_ngrams(block: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of a block's n-grams of the given length, and their counts in its training texts."""
    _, text_lengths, ngrams = _decode_block(block["tokens"], length)
    level = ngrams.levels[-1]
    counts = np.bincount(
        ngrams.longest[np.repeat(block["learns"], text_lengths)], minlength=level.stop
    )[level]
    keys = ngrams.keys(unpack(block["word_keys"]))[level]
    sort_order = np.argsort(keys)
    return keys[sort_order], counts[sort_order]


def _score_block(
    block: pa.Table,
    global_counts: pa.Table,
    model: NgramModel,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    tokens, text_lengths, ngrams = _decode_block(
        block["tokens"][0].as_py(), model.order
    )
    keys = ngrams.keys(unpack(block["word_keys"][0].as_py()))
    counts = np.full(len(keys), train_tokens)
    for length, level in enumerate(ngrams.levels, 1):
        counts[level.start + np.argsort(keys[level])] = decode_totals(
            global_counts.filter(pc.equal(global_counts["length"], length))
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(text_lengths) - text_lengths)

    word_counts = counts[ngrams.levels[0]]
    unigram_log_probs = np.log10(
        (word_counts + model.base_count)
        / (train_tokens + model.base_count * (vocab_size + 1))
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["ids"]),
            "held_out": pc.invert(pc.list_flatten(block["learns"])),
            "n_tokens": text_lengths,
            "n_known": sum_per_text(np.sign(word_counts)[tokens]),
            "train_tokens": np.full(len(text_lengths), train_tokens),
            "base_score": sum_per_text(unigram_log_probs[tokens]),
            "score": sum_per_text(
                BackoffAutomaton(ngrams, counts, vocab_size, model.novelty).traverse(
                    tokens
                )
            ),
        }
    )
