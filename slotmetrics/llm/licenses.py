"""License detection using the Dice coefficient over word bigrams, implemented with built-in Spark functions only.

A license may make up a whole text, span several paragraphs or be part of a sentence, with arbitrary line wrapping.
Layout is therefore ignored: each text is normalised and tokenised once, and any span of words may match a template.

Three filters reduce the number of comparisons without introducing false negatives:

- Size filter. At a coefficient of t, the smaller set has at least t / (2 - t) times as many bigrams as the larger. A
  span must therefore share that fraction of a template's bigrams, and cannot be much longer than the template.
- Prefix filter. Every match contains at least one of a few key bigrams preselected from its template. An equi-join
  on these keys pairs each text with its candidate templates.
- Run boundaries. Adding a template bigram never lowers a span's coefficient, and adding any other bigram at its edge
  never raises it. Only spans from the start of one run of template bigrams to the end of another are scored.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    forall,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotmetrics.functions.arrays import evaluate_once, constant_array, let
from slotmetrics.llm.license_templates import default_templates
from slotmetrics.llm.spans import find_match_spans, make_struct

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8_000_000
# Label format used when several licenses match a span equally well.
AMBIGUOUS = "ambiguous(%s)"

# Lowercasing a dotted capital I leaves a combining dot, which other spellings of the same word do not have.
_SPELLING_VARIANTS = {"licence": "license", "https": "http", "i\u0307": "i"}
_WORD = r"[\p{L}\p{N}]+"
_REQUIRED_PHRASE = r"\[\[(.*?)\]\]"
# The copyright holder and year vary between copies of a license. The match stops early if another sentence follows.
_COPYRIGHT_LINE = r"(?i)\bcopyright[ \t]*(?:\(c\)|©)?[ \t]*\d{4}[^\n.]{0,80}?(?=all rights reserved|[\n.]|$)"
# Words too frequent to make selective join keys. They are still used if a template has no alternatives.
_STOP_WORDS = frozenset(
    "a all an and any as at be by can for if in is it may no not of on or the this to under use with work you".split()
)
_EPSILON = 1e-9
# Matches are grouped into blocks of this many characters to find overlaps. The size does not affect the result.
_BLOCK_SIZE = 256


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with its best span's ``dice``, ``start`` and ``end``.

    ``templates`` holds (license name, template text) pairs. Phrases in ``[[double brackets]]`` distinguish a license
    from others, and a match must contain all of their bigrams. A match is suppressed by a better one of similar size
    that covers its midpoint, so a fragment of one license is not mistaken for a related license. If several licenses
    match a span equally well, it is labelled ``ambiguous(A|B)``. Ties between matches of the same license are broken
    by largest template, then by earliest position.

    Offsets are zero-based code point positions with an exclusive end. Null texts and texts of fewer than two words
    produce no matches. Runtime is roughly linear in text length, regardless of the number of license notices. Rows
    with the same id, including null, are treated as one document. Other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON
    templates_df, keys = _prepare_templates(
        documents.sparkSession,
        default_templates() if templates is None else templates,
        min_overlap_ratio,
    )

    texts = (
        documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
        .withColumn(
            "bigrams", evaluate_once(_bigram_hashes(_normalised_words(col("text"))))
        )
        .withColumn(
            "present",
            evaluate_once(array_intersect("bigrams", constant_array(keys, "bigint"))),
        )
        .filter(size("present") > 0)
        .withColumn("places", evaluate_once(_word_offsets(col("text"))))
        .withColumn(
            "source",
            evaluate_once(make_struct(doc_id=col("doc_id"), digest=xxhash64("text"))),
        )
    )
    # The join yields one row per shared key, so deduplicate (text, template) pairs by keeping only the first key.
    candidates = (
        texts.select(
            "source", "bigrams", "places", "present", explode("present").alias("key")
        )
        .join(
            broadcast(templates_df.select("template", explode("keys").alias("key"))),
            "key",
        )
        .join(broadcast(templates_df), "template")
        .filter(col("key") == array_intersect("keys", "present")[0])
    )
    spans = candidates.select("source", inline(_matching_spans(min_dice)))

    best_span = F.min(
        struct(
            (-col("dice")).alias("distance"),
            (-col("size")).alias("smallness"),
            "start",
            "end",
        )
    )
    best_matches = (
        _suppress_overlapping_matches(spans)
        .groupBy(col("source.doc_id").alias("doc_id"), "license")
        .agg(best_span.alias("best"))
    )
    return best_matches.select(
        "doc_id",
        "license",
        (-col("best.distance")).alias("dice"),
        "best.start",
        "best.end",
    )


def _normalised_words(text: Column) -> Column:
    """Split a text into lowercase words, dropping punctuation and normalising spelling variants."""
    words = lower(array_join(regexp_extract_all(text, lit(_WORD), 0), " "))
    for variant, canonical in _SPELLING_VARIANTS.items():
        words = replace(words, lit(variant), lit(canonical))
    return split(words, " ")


def _word_offsets(text: Column) -> Column:
    return transform(
        find_match_spans(text, _WORD), lambda span: span.dropFields("value")
    )


def _map_bigrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def zip_adjacent(words: Column) -> Column:
        count = size(words) - 1
        return zip_with(F.slice(words, 1, count), F.slice(words, 2, count), combine)

    return let(words, zip_adjacent)


def _bigram_hashes(words: Column) -> Column:
    return _map_bigrams(words, lambda first, second: xxhash64(first, second))


def _matching_spans(min_dice: float) -> Column:
    """Return the best span of ``bigrams`` from each start, if it reaches ``min_dice`` against the joined template."""
    bigrams = col("bigrams")
    template_bigrams = col("wording")
    offsets = col("places")

    def score_span(first: Column, last: Column) -> Column:
        def compute_dice(span_bigrams: Column) -> Column:
            dice = (
                2
                * size(array_intersect(span_bigrams, template_bigrams))
                / (size(span_bigrams) + size(template_bigrams))
            )
            return when(size(array_except("essential", span_bigrams)) == 0, dice)

        dice = let(
            array_distinct(transform(sequence(first, last), lambda i: bigrams[i])),
            compute_dice,
        )
        start = offsets[first]["start"]
        middle = offsets[shiftright(first + last + 2, 1)]["start"]
        template_fields = {"license": col("license"), "size": size(template_bigrams)}
        return make_struct(
            dice=dice,
            start=start,
            end=offsets[last + 1]["end"],
            middle=middle,
            **template_fields,
        )

    def find_best_span(runs: Column, start_idx: Column) -> Column:
        def is_within_bounds(end_run: Column) -> Column:
            is_near = end_run["first"] - runs[start_idx]["last"] < col("reach")
            return is_near & (
                end_run["hits_through"] - runs[start_idx]["hits_before"] >= col("least")
            )

        # Runs are at least two positions apart, so at most reach / 2 later runs can be in range.
        end_indices = sequence(
            start_idx, least(start_idx + shiftright("reach", 1), size(runs) - 1)
        )
        end_runs = F.filter(transform(end_indices, lambda i: runs[i]), is_within_bounds)
        spans = transform(
            end_runs,
            lambda end_run: score_span(runs[start_idx]["first"], end_run["last"]),
        )
        matches = F.filter(spans, lambda span: span["dice"] >= min_dice)
        return let(
            matches,
            lambda arr: get(
                arr, array_position(arr["dice"], array_max(arr["dice"])).cast("int") - 1
            ),
        )

    def find_best_span_per_run(runs: Column) -> Column:
        return transform(runs, lambda _, i: find_best_span(runs, i))

    def find_spans(shared_bigrams: Column) -> Column:
        hits = _drop_nulls(
            transform(
                bigrams,
                lambda bigram, i: when(array_contains(shared_bigrams, bigram), i),
            )
        )
        return when(
            size(shared_bigrams) >= col("least"),
            _drop_nulls(let(let(hits, _consecutive_runs), find_best_span_per_run)),
        )

    return let(array_intersect(bigrams, template_bigrams), find_spans)


def _consecutive_runs(hits: Column) -> Column:
    """Group sorted hit positions into consecutive runs, each with its exclusive and inclusive prefix sum of hits."""

    def find_boundaries(step: int) -> Column:
        is_boundary = transform(
            hits, lambda hit, i: ~get(hits, i + step).eqNullSafe(hit + step)
        )
        return _drop_nulls(transform(is_boundary, lambda flag, i: when(flag, i)))

    def make_run(start_idx: Column, end_idx: Column) -> Column:
        return make_struct(
            first=hits[start_idx],
            last=hits[end_idx],
            hits_before=start_idx,
            hits_through=end_idx + 1,
        )

    return zip_with(find_boundaries(-1), find_boundaries(1), make_run)


def _drop_nulls(values: Column) -> Column:
    return F.filter(values, lambda value: value.isNotNull())


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose midpoint lies within a better match, if their template sizes are within a factor of two."""

    def rank_key(match: Column) -> Column:
        # Break ties in favour of the larger template, since it accounts for more of the text.
        return make_struct(dice=match["dice"], size=match["size"])

    def is_competitor(other: Column, match: Column) -> Column:
        sizes = other["size"], match["size"]
        covers_midpoint = (other["start"] <= match["middle"]) & (
            match["middle"] < other["end"]
        )
        return (
            covers_midpoint
            & (rank_key(other) >= rank_key(match))
            & (greatest(*sizes) <= 2 * least(*sizes))
        )

    def resolve_overlaps(match: Column) -> Column:
        def label_if_best(competitors: Column) -> Column:
            names = array_sort(array_distinct(competitors["license"]))
            label = when(
                size(names) > 1, format_string(AMBIGUOUS, array_join(names, "|"))
            ).otherwise(names[0])
            is_best = forall(
                competitors, lambda other: rank_key(other) == rank_key(match)
            )
            return when(is_best, match.withField("license", label))

        is_midpoint_block = floor(match["middle"] / _BLOCK_SIZE) == col("block")
        return when(
            is_midpoint_block,
            let(
                F.filter("nearby", lambda other: is_competitor(other, match)),
                label_if_best,
            ),
        )

    blocks = sequence(
        floor(col("start") / _BLOCK_SIZE), floor(col("end") / _BLOCK_SIZE)
    )
    return (
        matches.withColumn("block", explode(blocks))
        .groupBy("source", "block")
        .agg(
            collect_set(
                struct("license", "dice", "size", "start", "end", "middle")
            ).alias("nearby")
        )
        .select("source", inline(_drop_nulls(transform("nearby", resolve_overlaps))))
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_overlap_ratio: float
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of templates with their bigram hashes, join ``keys`` and size bounds, and a list of all keys.

    ``least`` is the minimum number of bigrams a match must share with the template. ``reach`` is the exclusive upper
    bound on the distance between a match's first and last runs.
    """
    if sum(len(name) + len(text) for name, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    template_text = col("col")[1]
    words = _normalised_words(regexp_replace(template_text, _COPYRIGHT_LINE, " "))
    required_phrases = regexp_extract_all(template_text, lit(f"(?s){_REQUIRED_PHRASE}"))
    parsed_df = _literal_rows(spark, list(templates), "array<string>").select(
        col("col")[0].alias("license"),
        _map_bigrams(words, lambda first, second: array(first, second)).alias("pairs"),
        _bigram_hashes(words).alias("bigrams"),
        flatten(
            transform(
                required_phrases,
                lambda phrase: _bigram_hashes(_normalised_words(phrase)),
            )
        ).alias("essential"),
    )
    template_rows = [template for template in parsed_df.collect() if template.bigrams]

    template_counts = Counter(
        bigram for template in template_rows for bigram in set(template.bigrams)
    )
    records = []
    for license_name, pairs, bigrams, required_bigrams in template_rows:
        frequencies = {
            bigram: _estimate_bigram_frequency(pair, template_counts[bigram])
            for pair, bigram in zip(pairs, bigrams)
        }
        sorted_bigrams = sorted(frequencies, key=frequencies.get)
        min_overlap = math.ceil(len(sorted_bigrams) * min_overlap_ratio)
        keys = [bigram for bigram in sorted_bigrams if bigram in required_bigrams][
            :1
        ] or sorted_bigrams[: len(sorted_bigrams) - min_overlap + 1]
        bounds = {
            "least": min_overlap,
            "reach": math.floor(len(bigrams) / min_overlap_ratio),
        }
        records.append(
            {
                "license": license_name,
                "wording": sorted_bigrams,
                "essential": required_bigrams,
                "keys": keys,
                **bounds,
            }
        )

    hash_fields = ", ".join(
        f"{name}: array<bigint>" for name in ("wording", "essential", "keys")
    )
    templates_df = _literal_rows(
        spark,
        records,
        f"struct<license: string, {hash_fields}, least: int, reach: int>",
    )
    all_keys = sorted({key for template in records for key in template["keys"]})
    return templates_df.select(col("pos").alias("template"), "col.*"), all_keys


def _estimate_bigram_frequency(
    words: list[str], template_count: int
) -> tuple[int, int, int]:
    """Return a heuristic sort key for how often a bigram occurs in texts with no license or a different one."""
    return (
        sum(word in _STOP_WORDS or word.isdigit() for word in words),
        template_count,
        -len("".join(words)),
    )


def _literal_rows(spark: SparkSession, values: list, data_type: str) -> DataFrame:
    """Return the values as ``col``, indexed by ``pos``. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        posexplode(from_json(lit(json.dumps(values)), f"array<{data_type}>"))
    )
