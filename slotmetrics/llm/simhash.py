"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Rows are first deduplicated to one entry per fingerprint. Entries are then blocked into candidate groups without losing
a match: the bits are partitioned into blocks, and two near-duplicate fingerprints differ in at most ``max_distance``
blocks, so they agree on all others (Manku, Jain and Das Sarma, 2007). The initial number of blocks depends on the
corpus size. An oversized group, such as a cluster of near-duplicates, is split recursively on the bits that vary within
it until every group fits the size limit. Each task then indexes its groups and emits a spanning forest.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from slotmetrics.functions.arrays import constant_array
from slotmetrics.llm.batches import make_text_udf, to_utf8_bytes
from slotmetrics.llm.frames import look_up, unique_column_name
from slotmetrics.llm.gray_index import GrayIndex
from slotmetrics.operators.components import connected_components
from slotmetrics.operators.joins import join_lookup
from slotmetrics.sources.storage import materialize

SHINGLE_SEED = 42
_ENTRIES_PER_INDEX = 1 << 14
_SHINGLES_PER_STEP = 1 << 15
# Target a group size slightly below the limit, so that random variation rarely overflows a group.
_GROUP_LOAD_FACTOR = 0.9


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit fingerprint: the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle. A null or a text without words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    return make_text_udf(hash_batch, "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, as defined by ``cluster_fingerprints``."""
    fingerprint = simhash(col(text), shingle_words).alias("fingerprint")
    return cluster_fingerprints(
        documents.select(col(id_col).alias("doc_id"), fingerprint), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_group_size: int = 4096
) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) row with ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``max_group_size`` limits how
    many entries a task compares with each other and does not affect the result. Rows with the same id count as one
    document, but all are returned. A row with a null id or fingerprint adds no edges and is its own component.
    """
    rows = materialize(fingerprints.select("doc_id", "fingerprint"))
    non_null_rows = rows.dropna()
    entries = materialize(
        non_null_rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("rows")
        )
    )

    duplicate_fingerprints = entries.filter(col("rows") > 1).select(
        "fingerprint", "node"
    )
    exact_edges = join_lookup(
        non_null_rows, duplicate_fingerprints, ["fingerprint"]
    ).select("doc_id", "node")
    groups = _build_candidate_groups(entries.drop("rows"), max_distance, max_group_size)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    near_edges = (
        groups.repartition("group")
        .sortWithinPartitions("group", "node", "fingerprint")
        .mapInArrow(
            lambda batches: _spanning_edges(batches, max_distance),
            f"doc_id {id_type}, node {id_type}",
        )
    )
    roots = connected_components(near_edges.union(exact_edges)).toDF("doc_id", "root")
    rows_with_roots = join_lookup(rows, roots, ["doc_id"], "left")
    return rows_with_roots.select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group: the one with the smallest id, even if that id repeats. Rows with a null id are kept."""
    groups = find_near_duplicate_groups(
        documents, shingle_words, max_distance, id_col, text
    ).dropna(subset="doc_id")
    is_canonical = col("doc_id") == col("component_id")
    duplicate_ids = (
        groups.groupBy("doc_id", "component_id")
        .count()
        .filter(~is_canonical | (col("count") > 1))
    )
    duplicate_ids = materialize(
        duplicate_ids.select("doc_id", is_canonical.alias("stays"))
    )

    flag_col = unique_column_name(documents, "stays")
    flagged_docs = look_up(documents, col(id_col), duplicate_ids, flag_col)
    unique_docs = flagged_docs.filter(col(flag_col).isNull()).drop(flag_col)
    if duplicate_ids.filter("stays").isEmpty():
        return unique_docs
    repeated_docs = (
        flagged_docs.filter(flag_col)
        .drop(flag_col)
        .select(col(id_col).alias("doc_id"), struct("*").alias("row"))
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def initial_blocking_masks(
    num_entries: int, max_distance: int, max_group_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Each mask replicates every entry, so masks are only as wide as needed to spread unrelated fingerprints into groups
    of ``max_group_size``. At distance 4 and group size 4,096, this gives 5 masks for up to 15 million entries, 15 for
    up to 3.8 billion, and 35 for up to 490 billion, whereas recursive five-way splits would make up to 125 copies.
    """
    for num_matching_blocks in range(1, max(65 - max_distance, 2)):
        num_blocks = max_distance + num_matching_blocks
        block_masks = [
            sum(1 << bit for bit in range(offset, 64, num_blocks))
            for offset in range(num_blocks)
        ]
        masks = list(map(sum, combinations(block_masks, num_matching_blocks)))
        if num_entries <= _GROUP_LOAD_FACTOR * max_group_size * 2 ** min(
            map(int.bit_count, masks)
        ):
            break
    return masks


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))), np.uint8
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(digests), 8 * _SHINGLES_PER_STEP):
        bits = np.unpackbits(digests[start : start + 8 * _SHINGLES_PER_STEP])
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(digests) // 16).tobytes(), "big", signed=True
    )


def _build_candidate_groups(
    entries: DataFrame, max_distance: int, max_group_size: int
) -> DataFrame:
    """Assign entries to groups of bounded size, such that every near-duplicate pair shares at least one group."""
    # A group larger than 2**max_distance has at least one varying bit per block, so every block mask splits it.
    max_group_size = max(max_group_size, 2**max_distance)
    masks = np.array(
        initial_blocking_masks(entries.count(), max_distance, max_group_size), np.uint64
    ).view(np.int64)
    pending = _split_groups(
        entries.withColumns({"group": lit(0), "hands": constant_array(masks, "bigint")})
    )
    small_groups = pending.limit(0)
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        large_groups = pending.groupBy("group").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        block_masks = _split_mask_round_robin(col("varying"), max_distance + 1).alias(
            "hands"
        )
        large_groups = materialize(
            large_groups.filter(col("size") > max_group_size).select(
                "group", block_masks
            )
        )
        if large_groups.isEmpty():
            return small_groups.union(pending)
        entries_with_masks = join_lookup(pending, large_groups, ["group"], "left")
        small_groups = small_groups.union(
            entries_with_masks.filter(col("hands").isNull()).drop("hands")
        )
        pending = materialize(_split_groups(entries_with_masks))


def _split_groups(entries: DataFrame) -> DataFrame:
    """Explode each entry into one subgroup per mask in ``hands``, keyed by its masked fingerprint."""
    subgroup = xxhash64("group", "hand", col("fingerprint").bitwiseAND(col("hand")))
    return entries.withColumn("hand", explode("hands")).select(
        subgroup.alias("group"), "fingerprint", "node"
    )


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` masks."""
    bits = transform(
        sequence(lit(0), lit(63)), lambda i: call_function("shiftleft", expr("1L"), i)
    )
    set_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return aggregate(block_bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root entry to its root, the first entry of its component within the group."""
    for entries in _rebatch_by_group(batches):
        index = GrayIndex(
            entries["group"].to_numpy(),
            entries["fingerprint"].to_numpy().view(np.uint64),
        )
        roots = index.clusters(max_distance)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "doc_id": entries["node"].take(non_roots),
                "node": entries["node"].take(roots[non_roots]),
            }
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by group so that no group spans two batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ENTRIES_PER_INDEX:
            entries = pa.concat_batches(buffer)
            groups = entries["group"].to_numpy()
            last_group_start = int(np.searchsorted(groups, groups[-1]))
            buffer = [entries.slice(last_group_start)]
            yield entries.slice(0, last_group_start)
    if buffer:
        yield pa.concat_batches(buffer)
