"""Publisher and keyword suggestions for slots whose names match no publisher rule."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collate,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    instr,
    least,
    left,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
)

from slotmetrics.analytics.publishers import with_member_and_site
from slotmetrics.functions.totals import total, sum_subtotals
from slotmetrics.operators.facts import current_typed_facts, filter_dated_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import last_per_key, add_row_numbers
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.schemas import MAX_COLUMN_LENGTHS
from slotmetrics.sources.storage import materialize

_LETTER = r"\p{L}"
_WORD = r"[\p{L}\p{M}\p{N}]{2,}"
# Subword patterns: a part delimited by a case change or a digit, and a character of a script written without spaces.
_WORD_PART = r"\p{Lu}?[\p{Ll}\p{M}]{3,}|\p{Lu}{2,}(?!\p{Ll})"
_UNSPACED_SCRIPT = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"
_UNSPACED_NGRAM_LENGTHS = range(2, 7)
_MIN_FRAGMENT_LENGTH = 5
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}]"


def suggest_publishers(
    facts: DataFrame, rules: PublisherRules, new_since: date
) -> DataFrame:
    """Suggest a publisher for unmatched slots and, for validation, for slots first seen on or after ``new_since``.

    The suggestion is the most common publisher among the remaining slots, based on their latest names. It uses
    slots of the same site if there are any, then of the same member, then all slots. ``confidence`` is that
    publisher's share of the votes, smoothed by adding one to the denominator.
    """
    is_new = (F.min("day") >= new_since).alias("is_new")
    latest_names = last_per_key(
        filter_dated_facts(facts), ["pid"], ["day", "id"], ["slot_name"], is_new
    )
    slots = materialize(
        with_member_and_site(rules.assign(latest_names))
        .withColumn("market", lit(0))
        .drop("slot_name")
    )
    is_training_slot = ~col("is_new") & ~col("publisher").isin(
        rules.other, rules.unknown
    )

    keys_by_scope = {
        "by_site": ["member_no", "site_no"],
        "by_member": ["member_no"],
        "by_market": ["market"],
    }
    suggestion = struct(
        min_by("publisher", struct(-col("count"), "publisher")).alias("suggested"),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )
    target_slots = slots.filter(~is_training_slot)
    for scope, keys in keys_by_scope.items():
        votes = slots.filter(is_training_slot).groupBy(*keys, "publisher").count()
        target_slots = join_lookup(
            target_slots, votes.groupBy(keys).agg(suggestion.alias(scope)), keys, "left"
        )
    return target_slots.withColumn("outcome", coalesce(*keys_by_scope)).select(
        "pid", "publisher", "is_new", "outcome.*"
    )


def discover_keywords(
    facts: DataFrame,
    rules: PublisherRules,
    min_names: int = 2,
    min_precision: float = 0.9,
) -> DataFrame:
    """Propose words from unmatched names as new keywords, ranked by the revenue that they would capture.

    A word qualifies if nearly all slots that use it are unmatched (``precision``), which excludes formats
    and devices. Each unmatched name is then attributed to its word with the most members, since a publisher
    serves many members whereas an app name belongs to one. A proposal needs at least ``min_names`` distinct
    names, which excludes placeholders such as ``test``. ``variant_of`` is an existing keyword that differs
    only in case, accents, width or punctuation.

    Rules match substrings, so any run of five or more letters shared by ``min_names`` unmatched names is also a
    candidate. A whole token used by several members and at least ``min_names`` names takes precedence over such
    substrings, so ``marrow`` and ``sparrow`` are not merged into ``arrow``.
    """
    occurrences = materialize(_word_occurrences(facts, rules, min_names))
    keyword_stats = occurrences.groupBy("keyword").agg(
        avg(col("unmatched").cast("int")).alias("precision"),
        count_distinct(when(col("unmatched"), col("member_no"))).alias("member_count"),
        count_distinct(when(col("unmatched"), col("slot_name"))).alias("names"),
        count("*").alias("uses"),
    )
    candidates = join_lookup(
        occurrences.filter("unmatched"),
        keyword_stats.filter(col("precision") >= min_precision),
        ["keyword"],
    )
    is_token = array_contains(_tokenize_name(col("slot_name")), col("keyword"))
    is_frequent_token = (
        (col("member_count") > 1) & (col("names") >= min_names) & is_token
    )
    priority_order = [
        is_frequent_token,
        "member_count",
        "uses",
        -instr("slot_name", col("keyword")),
        "keyword",
    ]
    proposals = (
        last_per_key(
            candidates,
            ["pid", "slot_name"],
            priority_order,
            ["keyword", "member_count", "precision", "revenue"],
        )
        .groupBy("keyword", "member_count", "precision")
        .agg(
            count_distinct("pid").alias("slot_count"),
            count_distinct("slot_name").alias("name_count"),
            sum_subtotals(col("revenue")).alias("revenue"),
            F.min("slot_name").alias("example_name"),
        )
        .filter(col("name_count") >= min_names)
    )
    ranked = add_row_numbers(
        _with_known_spelling(proposals, rules), [desc("revenue"), "keyword"]
    )
    output_columns = [
        "keyword",
        "variant_of",
        "slot_count",
        "member_count",
        "revenue",
        "precision",
        "example_name",
    ]
    return ranked.select((col("pos") + 1).alias("place"), *output_columns)


def _word_occurrences(
    facts: DataFrame, rules: PublisherRules, min_names: int
) -> DataFrame:
    """Return one row per slot, name and candidate token or substring, with the revenue earned under that name."""
    grouped_facts = current_typed_facts(facts, "slot_name", "revenue").groupBy(
        "pid", "slot_name"
    )
    slots = with_member_and_site(
        rules.assign(grouped_facts.agg(total(col("revenue")).alias("revenue")))
    )
    is_unmatched = (col("publisher") == rules.other).alias("unmatched")
    slots = materialize(
        slots.select("pid", "slot_name", "member_no", "revenue", is_unmatched)
    )
    names = slots.select("slot_name", "unmatched").distinct()
    tokens = names.select(
        "slot_name", explode(_tokenize_name(col("slot_name"))).alias("keyword")
    )
    keywords = (
        tokens.filter(col("keyword").rlike(_LETTER))
        .union(_find_frequent_substrings(names, min_names))
        .distinct()
    )
    return join_lookup(slots, keywords, ["slot_name"])


def _tokenize_name(name: Column) -> Column:
    """Split a name into words, subwords and, for scripts written without spaces, character n-grams."""
    patterns = [
        f"({_WORD})",
        f"({_WORD_PART})",
        *(
            f"(?=({_UNSPACED_SCRIPT}{{{length}}}))"
            for length in _UNSPACED_NGRAM_LENGTHS
        ),
    ]
    return concat(*(regexp_extract_all(name, lit(pattern)) for pattern in patterns))


def _find_frequent_substrings(names: DataFrame, min_names: int) -> DataFrame:
    """Return each name's letter-only substrings that occur in at least ``min_names`` unmatched names.

    These may be words with no delimiter around them. Only frequent substrings are extended, and their length
    doubles on each pass, so a few passes cover any length.
    """

    def filter_frequent(substrings: DataFrame) -> DataFrame:
        name_counts = (
            substrings.filter("unmatched")
            .groupBy("keyword")
            .agg(count_distinct("slot_name").alias("names"))
        )
        return join_lookup(
            substrings,
            name_counts.filter(col("names") >= min_names),
            ["keyword"],
            "left_semi",
        )

    suffix_pattern = (
        f"(?=({_LETTER}{{{_MIN_FRAGMENT_LENGTH},{MAX_COLUMN_LENGTHS['slot_name']}}}))"
    )
    suffixes = names.withColumn(
        "rest", explode(regexp_extract_all("slot_name", lit(suffix_pattern)))
    )
    length, candidate_dfs = _MIN_FRAGMENT_LENGTH, []
    while not candidate_dfs or not suffixes.isEmpty():
        suffixes = materialize(
            filter_frequent(suffixes.withColumn("keyword", left("rest", lit(length))))
        )
        lengths = sequence(lit(length), least(F.length("rest"), lit(2 * length - 1)))
        candidate_dfs.append(
            suffixes.withColumn(
                "keyword", explode(transform(lengths, lambda size: left("rest", size)))
            )
        )
        length *= 2
        suffixes = suffixes.filter(F.length("rest") >= length)
    return filter_frequent(
        reduce(DataFrame.unionByName, candidate_dfs).drop("rest").distinct()
    ).select("slot_name", "keyword")


def _with_known_spelling(proposals: DataFrame, rules: PublisherRules) -> DataFrame:
    normalized_keyword = collate(
        regexp_replace("keyword", _PUNCTUATION, ""), "UNICODE_CI_AI"
    ).alias("spelling")
    existing_keywords = rules.table.groupBy(normalized_keyword).agg(
        min_by("keyword", "rule_pos").alias("variant_of")
    )
    return (
        proposals.select("*", normalized_keyword)
        .join(existing_keywords, "spelling", "left")
        .drop("spelling")
    )
