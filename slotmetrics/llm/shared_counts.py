"""Distributed count aggregation that returns to each sender the global totals of its keys, with bounded task size.

Keys are 64-bit hashes, range-partitioned into shards. Each sender sends every shard one request containing its keys
in that range and their local counts. The shard sums the counts and responds with the totals. Even a hot key arrives
only once per sender, so there is no skew across shards.

With very many shards, each request would hold only a key or two, so a sender's fan-out is capped at ``fan_out``.
Beyond that, aggregation uses a tree of relays: each relay merges the requests of ``fan_out`` senders for one wide key
range, acts as a sender for the next level, and scatters the totals back.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotmetrics.llm.packing import pack, unpack
from slotmetrics.sources.storage import materialize

# Maps a sender row to its keys, sorted ascending, and their counts.
KeyCountFn = Callable[[dict], tuple[np.ndarray, np.ndarray]]

_REQUEST_SCHEMA = "sender int, shard int, first_key bigint, gaps binary, counts binary"
_RESPONSE_SCHEMA = "sender int, shard int, totals binary, n_counted bigint"


def aggregate_global_counts(
    senders: DataFrame,
    key_count_fn: KeyCountFn,
    num_shards: int,
    fan_out: int,
    num_ranges: int = 1,
) -> DataFrame:
    """Return the responses for each ``sender``, to be read with :func:`decode_totals`.

    Sender ids must not have large gaps. Summed over all responses, ``n_counted`` is the number of distinct keys with
    a nonzero total. In recursive calls, each sender covers one of ``num_ranges`` key ranges, assigned round-robin
    by sender id.
    """

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(num_shards, key).groupBy(key)

    num_subranges = num_ranges * fan_out
    if num_shards <= num_subranges:
        return materialize(
            partition_and_group(
                _build_requests(senders, key_count_fn, num_shards), "shard"
            ).applyInArrow(_reduce_shard, _RESPONSE_SCHEMA)
        )
    relay_id = (
        floor(col("sender") / num_subranges) * num_subranges + col("shard")
    ).cast("int")
    # The requests are as large as the corpus, so compute them twice rather than materialize them.
    requests = _build_requests(senders, key_count_fn, num_subranges).withColumn(
        "relay", relay_id
    )
    responses = aggregate_global_counts(
        partition_and_group(requests, "relay").applyInArrow(
            _merge_requests, _REQUEST_SCHEMA
        ),
        _decode_counts,
        num_shards,
        fan_out,
        num_subranges,
    )
    return materialize(
        partition_and_group(requests, "relay")
        .cogroup(partition_and_group(responses, "sender"))
        .applyInArrow(_scatter_responses, _RESPONSE_SCHEMA)
    )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into an array of totals, in key order."""
    shard_totals = [
        unpack(totals.as_py()) for totals in answers.sort_by("shard")["totals"]
    ]
    return np.concatenate([np.empty(0, np.uint64), *shard_totals])


def _build_requests(
    senders: DataFrame, key_count_fn: KeyCountFn, num_shards: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_REQUEST_SCHEMA))

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = key_count_fn(row)
            shard_ids, offsets = np.unique(
                (keys >> 32) * num_shards >> 32, return_index=True
            )
            shard_slices = (
                slice(*bounds) for bounds in pairwise([*offsets, len(keys)])
            )
            requests = [
                {
                    "sender": row["sender"],
                    "shard": shard,
                    **_encode_counts(keys[shard_slice], counts[shard_slice]),
                }
                for shard, shard_slice in zip(shard_ids.tolist(), shard_slices)
            ]
            yield pa.RecordBatch.from_pylist(requests, schema)

    return senders.mapInArrow(generate_requests, _REQUEST_SCHEMA)


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Pack sorted keys and their counts, delta-encoding the keys to save space."""
    deltas = np.diff(keys, prepend=keys[0])
    return {
        "first_key": int(keys.view(np.int64)[0]),
        "gaps": pack(deltas),
        "counts": pack(counts),
    }


def _decode_counts(question: dict) -> tuple[np.ndarray, np.ndarray]:
    first_key = np.int64(question["first_key"]).view(np.uint64)
    return first_key + np.cumsum(unpack(question["gaps"])), unpack(question["counts"])


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    keys, counts = zip(*map(_decode_counts, questions.to_pylist()))
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    end_offsets = np.cumsum([len(request_keys) for request_keys in keys])
    return (
        distinct_keys,
        np.bincount(inverse, np.concatenate(counts)),
        np.split(inverse, end_offsets[:-1]),
    )


def _build_responses(
    questions: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    n_counted: int,
) -> pa.Table:
    responses = questions.select(["sender", "shard"]).append_column(
        "totals", [[pack(totals[indices]) for indices in key_indices]]
    )
    return responses.append_column(
        "n_counted", [[n_counted] + [0] * (len(key_indices) - 1)]
    )


def _reduce_shard(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _sum_counts_by_key(questions)
    return _build_responses(
        questions, totals, key_indices, int(np.count_nonzero(totals))
    )


def _merge_requests(questions: pa.Table) -> pa.Table:
    keys, counts, _ = _sum_counts_by_key(questions)
    encoded_columns = {
        name: [value] for name, value in _encode_counts(keys, counts).items()
    }
    return pa.table(
        {
            "sender": questions["relay"][:1],
            "shard": questions["shard"][:1],
            **encoded_columns,
        }
    )


def _scatter_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, key_indices = _sum_counts_by_key(questions)
    return _build_responses(
        questions,
        decode_totals(answers),
        key_indices,
        sum(answers["n_counted"].to_pylist()),
    )
