"""Bloom filters that let rows unaffected by a join or aggregation skip its shuffle.

Most fact keys are written only once, and most lookups involve few keys. A Bloom filter selects candidate rows before
the shuffle. It has no false negatives, and its few false positives go through the exact operation that follows like
any other row, so it never changes the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from slotmetrics.sources.storage import materialize

# Words per bit column, which bounds the broadcast size. The false positive rate is about 5% at 40 million keys.
SIEVE_WORDS = 2**20
# Each key sets one bit per column, selected by the six bits of its hash that start at the given offset.
_BIT_COLUMN_OFFSETS = {f"_bits_{offset}": offset for offset in (40, 46, 52, 58)}


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of 64-bit words. Equal keys, including nulls, always get the same result."""

    keys: Sequence[str]
    words: DataFrame

    def picked(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._join(rows, "left_semi")

    def rest(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of :meth:`picked`."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bit_masks = _bit_positions(col("_key_hash"))
        join_conditions = [
            word_index == col("_word"),
            *(mask.bitwiseAND(col(name)) != 0 for name, mask in bit_masks.items()),
        ]
        hashed = rows.select("*", _hash(self.keys))
        return hashed.join(broadcast(self.words), join_conditions, how).drop(
            "_key_hash"
        )


def build_key_filter(rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
    """Build a Bloom filter of all keys in ``rows``."""
    return _build_bloom_filter(rows.select(_hash(keys)), keys)


def build_duplicate_key_filter(rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only key hashes are shuffled to find them."""
    return _build_bloom_filter(
        rows.groupBy(_hash(keys)).count().filter(col("count") > 1), keys
    )


def _build_bloom_filter(hashes: DataFrame, keys: Sequence[str]) -> BloomFilter:
    word_index, bit_masks = _bit_positions(col("_key_hash"))
    bitmap_aggs = (bit_or(mask).alias(name) for name, mask in bit_masks.items())
    return BloomFilter(
        keys, materialize(hashes.groupBy(word_index.alias("_word")).agg(*bitmap_aggs))
    )


def _hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal integers of different widths get the same hash."""
    return xxhash64(*(col(name).cast("string") for name in keys)).alias("_key_hash")


def _bit_positions(key_hash: Column) -> tuple[Column, dict[str, Column]]:
    """Return a key's word index and its bit mask for each bit column."""
    one = lit(1).cast("bigint")
    positions = {
        name: shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for name, offset in _BIT_COLUMN_OFFSETS.items()
    }
    bit_masks = {
        name: call_function("shiftleft", one, position)
        for name, position in positions.items()
    }
    return pmod(key_hash, lit(SIEVE_WORDS)), bit_masks
