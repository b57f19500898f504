"""Assignment of slots to publishers by matching keywords in slot names."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    substr,
    when,
    xxhash64,
)

from slotmetrics.functions.reuse import built_once
from slotmetrics.labels import OTHER, UNKNOWN, Labels, label
from slotmetrics.operators.joins import join_lookup

MAX_INLINE_RULES = 500


@built_once
def classify_publisher(keywords: tuple[str, ...], other: str, unknown: str) -> Column:
    """Return the first of ``keywords`` that is a literal substring of ``slot_name``."""
    slot_name = col("slot_name")
    publisher = when(slot_name.isNull(), unknown)
    for keyword in keywords:
        publisher = publisher.when(slot_name.contains(keyword), keyword)
    return publisher.otherwise(other)


class PublisherRules:
    """Keyword rules backed by a table of ``rule_pos`` and ``keyword``. The lowest position takes precedence.

    A small table is compiled into an expression, which needs no shuffle and works on streaming DataFrames.
    A larger one is matched by joining it to the substrings of the distinct slot names.
    """

    def __init__(self, table: DataFrame, labels: Labels = None):
        self.table = table
        self.other = label(OTHER, labels)
        self.unknown = label(UNKNOWN, labels)
        first_rules = (
            table.select("rule_pos", "keyword")
            .orderBy("rule_pos")
            .take(MAX_INLINE_RULES + 1)
        )
        self._inline = (
            dict(first_rules) if len(first_rules) <= MAX_INLINE_RULES else None
        )

    def digest(self) -> str:
        """Return a hash that changes whenever the rules or their labels change."""
        rules_signature = self._inline
        if rules_signature is None:
            rules_signature = self.table.agg(
                bit_xor(xxhash64("rule_pos", "keyword"))
            ).first()[0]
        return sha256(
            repr((rules_signature, self.other, self.unknown)).encode()
        ).hexdigest()

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``publisher``: the first matching keyword, ``other`` if none matches, or ``unknown`` for a null name."""
        if self._inline is not None:
            keywords = tuple(self._inline.values())
            return rows.withColumn(
                "publisher", classify_publisher(keywords, self.other, self.unknown)
            )
        first_matches = (
            self._matches(rows)
            .groupBy("slot_name")
            .agg(min_by("keyword", "rule_pos").alias("publisher"))
        )
        publisher = coalesce(
            "publisher", classify_publisher((), self.other, self.unknown)
        )
        return join_lookup(rows, first_matches, ["slot_name"], "left").select(
            *rows.columns, publisher.alias("publisher")
        )

    def with_matching_rules(self, rows: DataFrame) -> DataFrame:
        """Add ``matching_rules``: the positions of all rules that match the slot name, in order of precedence."""
        if self._inline is not None:
            match_exprs = [
                when(col("slot_name").contains(keyword), pos)
                for pos, keyword in self._inline.items()
            ]
            return rows.withColumn(
                "matching_rules",
                array_compact(array(*match_exprs).cast("array<bigint>")),
            )
        matches_by_name = (
            self._matches(rows)
            .groupBy("slot_name")
            .agg(sort_array(collect_set("rule_pos")).alias("found"))
        )
        matching_rules = coalesce("found", array()).alias("matching_rules")
        return join_lookup(rows, matches_by_name, ["slot_name"], "left").select(
            *rows.columns, matching_rules
        )

    def _matches(self, rows: DataFrame) -> DataFrame:
        if rows.isStreaming:
            raise ValueError(
                "so many rules are matched by a join; apply them inside foreachBatch"
            )
        keyword_lengths = self.table.agg(collect_set(length("keyword"))).scalar()
        return (
            rows.select("slot_name")
            .distinct()
            .withColumn("lengths", keyword_lengths)
            .select("slot_name", explode("lengths").alias("length"))
            .filter(col("length") <= length("slot_name"))
            .withColumn(
                "start",
                explode(sequence(lit(1), length("slot_name") - col("length") + 1)),
            )
            .select(
                "slot_name", substr("slot_name", "start", "length").alias("keyword")
            )
            .join(self.table, "keyword")
        )
