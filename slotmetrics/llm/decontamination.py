"""Detect and remove passages from benchmark test items in training texts.

Executors build one suffix automaton per size-bounded partition of the items. The automata's flat tables are measured
and broadcast, and each text is matched against all of them map-side. Additional passes over the texts are only needed
when the benchmark's tables exceed the per-task memory limit.
"""

import math
import pickle
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from slotmetrics.llm.automaton import SuffixAutomaton
from slotmetrics.llm.batches import make_text_udf, to_utf8_bytes
from slotmetrics.llm.frames import look_up, unique_column_name, with_struct_fields
from slotmetrics.sources.storage import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()

# The ellipsis is tokenised as a word, so the words on either side of a removed span cannot form a new match.
OMISSION_MARKER = "[…]"

_MATCHES_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "hits: array<struct<start: int, end: int>>, clean_text: binary>"
)
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "hits": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "clean_text": pa.binary(),
    }
)

Span = tuple[int, int]


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and memory limits for decontamination.

    A match must span at least ``window`` consecutive words of an item, or at least the fraction ``coverage`` of it.

    ``automaton_bytes`` is the approximate limit on item text per automaton, and ``pass_bytes`` limits the total size
    of the automata a task holds at once. An automaton is about ten times the size of its text. Neither limit affects
    the results.
    """

    window: int = 10
    coverage: float = 1.0
    automaton_bytes: int = 2_000_000
    pass_bytes: int = 400_000_000

    def window_of(self, n_words: int) -> int:
        """Return the minimum match length, in words, for an item of ``n_words`` words."""
        return max(1, min(self.window, math.ceil(self.coverage * n_words)))


def _build_tables(items: pa.Table, config: DecontaminationConfig) -> tuple:
    """Build the ``_Matcher`` constructor arguments for these items, using only built-in types."""
    vocabulary = {}
    encoded = [
        [vocabulary.setdefault(word, len(vocabulary)) for word in _tokenise(text)]
        for text in to_utf8_bytes(items["text"])
    ]
    windows = [config.window_of(len(word_ids)) for word_ids in encoded]
    min_window = min(
        (window for window, word_ids in zip(windows, encoded) if word_ids), default=1
    )
    return (
        vars(SuffixAutomaton(encoded, windows)),
        vocabulary,
        items["item_id"].to_pylist(),
        min_window,
    )


class _Matcher:
    """A suffix automaton together with its vocabulary and item ID lookup."""

    def __init__(
        self,
        tables: dict,
        vocabulary: dict[bytes, int],
        item_ids: list[str | None],
        min_window: int,
    ):
        self._automaton = SuffixAutomaton.from_tables(tables)
        self._vocabulary = vocabulary
        self._item_ids = item_ids
        self._shortest = min_window

    def find(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Return the matched word spans in a text and the IDs of the matching items."""
        word_ids = list(map(self._vocabulary.get, words, repeat(-1)))
        hits, windows = [], set()
        for run_start, run_end in self._known_stretches(word_ids):
            for start, end, window in self._automaton.matches(
                word_ids[run_start:run_end]
            ):
                hits.append((run_start + start, run_start + end))
                windows.add(window)
        item_indices = set(chain.from_iterable(map(self._automaton.owners, windows)))
        return _merge_spans(hits), {self._item_ids[i] for i in item_indices} - {None}

    def _known_stretches(self, word_ids: list[int]) -> Iterable[Span]:
        """Return the runs of in-vocabulary words long enough to match, since any other word resets the automaton."""
        oov_positions = np.flatnonzero(np.array([-1, *word_ids, -1], np.int32) < 0)
        long_runs = np.flatnonzero(
            oov_positions[1:] - oov_positions[:-1] > self._shortest
        )
        return zip(
            oov_positions[long_runs].tolist(),
            (oov_positions[long_runs + 1] - 1).tolist(),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit`` (matched word count), ``items``, ``hits`` and ``clean_text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``items`` lists the distinct IDs of matching items as
    sorted strings. ``hits`` holds merged, zero-based, end-exclusive spans of word positions; ``clean_text`` replaces
    each with ``OMISSION_MARKER``. Null or empty texts have no words, and null or empty items match nothing. Items with
    a null ID still match but are not listed. Duplicate items count once, and duplicate documents get the same results.
    """
    *prior_passes, last_pass = _build_automata_by_pass(benchmark, config)
    prior_col = unique_column_name(documents, "earlier")
    inputs = [col(text_col)]
    if prior_passes:
        digest = sha2(col(text_col), 256)
        documents = look_up(
            documents,
            digest,
            _find_prior_matches(documents, prior_passes, col(text_col), digest),
            prior_col,
        )
        inputs.append(col(prior_col))
    annotated = with_struct_fields(
        documents, _find_matches(_broadcast_automata(last_pass), *inputs)
    ).drop(prior_col)
    return annotated.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), text_col)
    )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    max_hit_ratio: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Remove matched spans from each text, and drop rows that would lose more than ``max_hit_ratio`` of their words.

    Texts with no matches (including nulls) and all other columns are left unchanged.
    """
    packed = documents.select(struct("*").alias("row"), col(text_col).alias("text"))
    filtered = find_contamination(packed, benchmark, config).filter(
        col("n_hit") <= max_hit_ratio * col("n_words")
    )
    return filtered.select(
        col("row").withField(text_col, col("clean_text")).alias("row")
    ).select("row.*")


def _tokenise(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _build_automata_by_pass(
    benchmark: DataFrame, config: DecontaminationConfig
) -> list[DataFrame]:
    """Build the automata for each pass over the texts. Items are hash-partitioned according to their total size."""

    def build_automaton(key: tuple[pa.Scalar], items: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": pa.array(key),
                "tables": [pickle.dumps(_build_tables(items, config))],
            }
        )

    items = benchmark.select(col("item_id").cast("string"), "text")
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_parts = math.ceil(n_bytes / config.automaton_bytes)
    part = pmod(xxhash64("item_id", "text"), n_parts).cast("int")
    partitioned = (
        items.filter(col("text") != "")
        .distinct()
        .withColumn("part", part)
        .repartitionById(n_parts, "part")
    )
    automata = materialize(
        partitioned.groupBy("part").applyInArrow(
            build_automaton, "part int, tables binary"
        )
    )

    passes, used_bytes = [[]], 0
    for part_id, n_bytes in sorted(
        automata.select("part", octet_length("tables")).collect()
    ):
        if passes[-1] and used_bytes + n_bytes > config.pass_bytes:
            passes, used_bytes = [*passes, []], 0
        passes[-1].append(part_id)
        used_bytes += n_bytes
    return [automata.filter(col("part").isin(part_ids)) for part_ids in passes]


def _broadcast_automata(automata: DataFrame) -> list[Broadcast]:
    sc = automata.sparkSession.sparkContext
    return [
        sc.broadcast(pickle.loads(row.tables)) for row in automata.toLocalIterator()
    ]


def _find_prior_matches(
    documents: DataFrame, passes: list[DataFrame], text: Column, digest: Column
) -> DataFrame:
    """Run the given passes and return their matches, keyed by the digest of each contaminated text."""
    results = []
    for broadcasts in map(_broadcast_automata, passes):
        matches = documents.select(
            digest.alias("digest"), _find_matches(broadcasts, text).alias("found")
        )
        contaminated = matches.filter("found.n_hit > 0").select(
            "digest", struct("found.items", "found.hits").alias("found")
        )
        results.append(materialize(contaminated.distinct()))
        for automaton in broadcasts:
            automaton.unpersist()
    return reduce(DataFrame.union, results).groupBy("digest").agg(collect_list("found"))


def _find_matches(
    automata: list[Broadcast], text: Column, *prior_cols: Column
) -> Column:
    def match_text(
        matchers: list[_Matcher], text: bytes, prior_matches: list[dict] | None = None
    ) -> tuple:
        words = _tokenise(text)
        matches = [matcher.find(words) for matcher in matchers]
        matches += [
            ([(hit["start"], hit["end"]) for hit in prior["hits"]], prior["items"])
            for prior in prior_matches or ()
        ]
        hits = _merge_spans([span for spans, _ in matches for span in spans])
        items = {item for _, item_ids in matches for item in item_ids}
        clean_text = (
            OMISSION_MARKER.encode().join(_segments_outside_spans(text, hits))
            if hits
            else None
        )
        return (
            len(words),
            sum(end - start for start, end in hits),
            sorted(items),
            hits,
            clean_text,
        )

    def match_batch(texts: pa.Array, *prior_arrays: pa.Array) -> pa.Array:
        matchers = [_Matcher(*automaton.value) for automaton in automata]
        results = map(
            match_text,
            repeat(matchers),
            to_utf8_bytes(texts),
            *(prior.to_pylist() for prior in prior_arrays),
        )
        return pa.array(list(results), _MATCHES_ARROW_TYPE)

    return make_text_udf(match_batch, _MATCHES_SCHEMA)(text, *prior_cols)


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _segments_outside_spans(text: bytes, spans: Sequence[Span]) -> Iterator[bytes]:
    word_spans = [word.span() for word in _WORD.finditer(text)]
    offset = 0
    for start, end in spans:
        yield text[offset : word_spans[start][0]]
        offset = word_spans[end - 1][1]
    yield text[offset:]
