"""Detect credentials by matching known patterns and by scoring the randomness of long tokens.

Two first-order character-level Markov chains are trained on labelled samples, one on random strings and
one on ordinary identifiers. A token's score is their log-likelihood ratio, in bits per transition. Training
and scanning use only built-in functions, and scanning needs no shuffle.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    flatten,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from slotmetrics.functions.arrays import constant_array, let
from slotmetrics.llm.frames import hash_to_uniform
from slotmetrics.llm.spans import find_match_spans, make_struct, prefix_scan

# A character's state is its 1-based index in this string. State 0 is a token boundary or any other character.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1

# Each entry is (kind, regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
SECRET_TYPES = (*(kind for kind, *_ in SECRET_PATTERNS), "random")

# Words that are common in source code identifiers, regardless of the corpus language.
IDENTIFIER_WORDS = """
abstract access account adapter add address allocate application args array async attribute auth background base
batch binary block buffer build bytes cache callback channel check child class client close column command
compare component config connection context controller convert copy count create current cursor data database
debug decode default delete description dialog directory display document download element enable encode error
event exception execute export factory fetch field file filter find format function get graph handler hash
header http image import index info init input instance interface internal item java job json key layout length
list listener load local lock log manager map max memory message method module name network next node null
number object offset option output package parse path pixel process project property provider proxy public
query queue read register remove render request resource response result runtime save schema search server
service session set size source sql src start state stream string sync system table task test thread timeout
type update url user util valid value version view widget window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition, in bits, for random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio, which is positive if the token is more likely random."""
        return let(
            constant_array(self.log_ratios, "double"),
            lambda log_ratios: _randomness_score(token, log_ratios),
        )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.01
) -> RandomnessModel:
    """Fit both Markov chains on the ``sample`` and ``is_random`` columns, skipping rows where either is null.

    Each state's transition probabilities are mixed with a uniform distribution of weight ``smoothing``, so that no
    single transition dominates a score. Only the transition counts are collected. With no samples, every score is 0.
    """
    transitions = samples.filter(col("is_random").isNotNull()).select(
        "is_random", explode(_transition_indices(col("sample")))
    )
    counts = {label: [0] * NUM_STATES**2 for label in (False, True)}
    for label, transition, count in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        counts[label][transition] = count

    def compute_transition_probs(label: bool) -> list[float]:
        rows = (
            counts[label][start : start + NUM_STATES]
            for start in range(0, NUM_STATES**2, NUM_STATES)
        )
        probs = (
            (count + 1 / NUM_STATES) / (sum(row) + 1) for row in rows for count in row
        )
        return [(1 - smoothing) * prob + smoothing / NUM_STATES for prob in probs]

    prob_pairs = zip(compute_transition_probs(True), compute_transition_probs(False))
    return RandomnessModel(
        tuple(
            round(math.log2(p_random / p_identifier), 3)
            for p_random, p_identifier in prob_pairs
        )
    )


def generate_labelled_samples(
    documents: DataFrame,
    text: str = "text",
    max_documents: int = 300,
    num_seeds: int = 2000,
) -> DataFrame:
    """Generate synthetic training samples for a corpus with no hand-labelled data.

    Identifiers are built in common naming styles from the words of up to ``max_documents`` documents and from
    ``num_seeds`` combinations of ``IDENTIFIER_WORDS``. Random strings are ``num_seeds`` digests in common encodings.
    """
    seeds = documents.sparkSession.range(num_seeds).select(
        col("id").cast("string").alias("seed")
    )
    texts = documents.select(
        col(text).alias("text"), hash_to_uniform(col(text)).alias("draw")
    )
    texts = texts.filter(col("draw") * documents.count() < 2 * max_documents).distinct()
    texts = texts.orderBy("draw", "text").limit(max_documents)
    phrases = regexp_extract_all("text", lit("[A-Za-z]+(?: [A-Za-z]+){0,2}"), 0)
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    sampled_words = (
        vocabulary[pmod(F.hash("seed", lit(position)), len(IDENTIFIER_WORDS))]
        for position in range(3)
    )

    words = texts.select(explode(phrases).alias("phrase")).select(
        split(lower("phrase"), " ").alias("words")
    )
    words = words.union(seeds.select(array(*sampled_words)))
    identifiers = words.select(
        _generate_identifier(col("words")).alias("sample"),
        lit(False).alias("is_random"),
    )
    return identifiers.union(
        seeds.select(explode(_generate_random_strings(col("seed"))), lit(True))
    )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start``, ``end`` and ``score``, sorted by start and kind.

    Every match of a known pattern is reported. A token with at least ``min_length`` characters and a score of at
    least ``min_score`` is reported with kind ``random``, unless it lies within such a match. Offsets are zero-based,
    end-exclusive code point positions. Null or empty text has no secrets, and duplicate rows each get their own result.

    A span covers only the secret. ``match_start`` is the start of the full match, such as the name in an assignment.
    """
    non_null_text = coalesce(col(text), lit(""))
    log_ratios = constant_array(model.log_ratios, "double")
    return documents.withColumn(
        "secrets",
        let(
            log_ratios,
            lambda ratios: _detect_secret_spans(
                non_null_text, ratios, min_length, min_score
            ),
        ),
    )


def full_match_spans(secrets: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each full match, including any assigned name, sorted by start and kind."""

    def to_full_span(secret: Column) -> Column:
        rank = array_position(lit(list(SECRET_TYPES)), secret["kind"])
        return make_struct(
            start=secret["match_start"],
            rank=rank,
            end=secret["end"],
            kind=secret["kind"],
        )

    return transform(
        sort_array(transform(secrets, to_full_span)),
        lambda span: span.dropFields("rank"),
    )


def format_spans(secrets: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _detect_secret_spans(
    text: Column, log_ratios: Column, min_length: int, min_score: float
) -> Column:
    matches_by_kind = [
        _find_valid_matches(
            text,
            rank,
            pattern,
            group,
            lambda value, min_chars=min_chars: length(value) >= min_chars,
        )
        for rank, (_, pattern, group, min_chars) in enumerate(SECRET_PATTERNS)
    ]
    token_pattern = rf"(?<![\w+/-])[\w+/-]{{{min_length},}}={{0,2}}"
    matches_by_kind.append(
        _find_valid_matches(
            text,
            len(SECRET_PATTERNS),
            token_pattern,
            0,
            lambda value: _randomness_score(value, log_ratios) >= min_score,
        )
    )

    def to_secret(span: Column) -> Column:
        kind = lit(list(SECRET_TYPES))[span["rank"]]
        score = _randomness_score(span["value"], log_ratios)
        return make_struct(
            kind=kind,
            start=span["start"],
            end=span["end"],
            score=score,
            match_start=span["match_start"],
        )

    sorted_spans = sort_array(flatten(array_compact(array(*matches_by_kind))))
    return transform(let(sorted_spans, _drop_covered_tokens), to_secret)


def _randomness_score(token: Column, log_ratios: Column) -> Column:
    total = aggregate(
        _transition_indices(token),
        lit(0.0),
        lambda acc, transition: acc + log_ratios[transition],
    )
    return total / (length(token) + 1)


def _transition_indices(token: Column) -> Column:
    """Return the token's transitions, including both boundaries, as indices into the flattened transition matrix."""
    boundary = array(lit(0))
    states = transform(
        split(token, ""), lambda character: F.position(character, lit(ALPHABET))
    )
    return let(
        states,
        lambda path: zip_with(
            concat(boundary, path),
            concat(path, boundary),
            lambda prev, curr: prev * NUM_STATES + curr,
        ),
    )


def _generate_identifier(words: Column) -> Column:
    """Build an identifier from lowercase words, using their hash to select a common naming style."""
    hash_digits = shiftrightunsigned(xxhash64(words), 1).cast("string")
    snake = array_join(words, "_")
    pascal = array_join(transform(words, lambda word: initcap(word)), "")
    joined = array_join(words, "")
    styles = (
        snake,
        upper(snake),
        pascal,
        concat(substring(joined, 1, 1), substr(pascal, lit(2))),
        joined,
        upper(joined),
        initcap(joined),
        array_join(words, "-"),
        array_join(words, "/"),
        concat(pascal, substring(hash_digits, -2, 2)),
        concat_ws("_", snake, substring(hash_digits, -8, 8)),
        concat_ws(
            "/",
            substring(hash_digits, -4, 4),
            concat_ws("-", substring(hash_digits, -6, 2), words),
        ),
        hash_digits,
    )
    return elt(pmod(F.hash(words), len(styles)) + 1, *styles)


def _generate_random_strings(seed: Column) -> Column:
    """Encode the seed's digest as hex, standard and URL-safe Base64, and single-case alphanumeric strings."""
    digest = sha2(seed, 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    alphanumeric = translate(base64, "+/", "")
    hex_strings = substring(digest, 1, 24), upper(substring(digest, 25, 24))
    return array(
        *hex_strings,
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    )


def _find_valid_matches(
    text: Column,
    rank: int,
    pattern: str,
    group: int,
    is_valid: Callable[[Column], Column],
) -> Column:
    """Return the valid matches, or null if there are none. Most texts have none, and skip the offset computation."""
    has_valid_match = exists(
        regexp_extract_all(text, lit(pattern), group), lambda value: is_valid(value)
    )

    def to_sortable_span(span: Column, match: Column) -> Column:
        end = span["end"]
        match_start = end - length(match)
        return make_struct(
            start=span["start"],
            rank=lit(rank),
            end=end,
            value=span["value"],
            match_start=match_start,
        )

    spans = zip_with(
        find_match_spans(text, pattern, group),
        regexp_extract_all(text, lit(pattern), 0),
        to_sortable_span,
    )
    return when(has_valid_match, F.filter(spans, lambda span: is_valid(span["value"])))


def _drop_covered_tokens(spans: Column) -> Column:
    def is_pattern_match(span: Column) -> Column:
        return span["rank"] < len(SECRET_PATTERNS)

    pattern_ends = transform(
        spans, lambda span: when(is_pattern_match(span), span["end"]).otherwise(0)
    )
    return let(
        prefix_scan(pattern_ends, greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, index: is_pattern_match(span)
            | (span["end"] > max_ends[index]),
        ),
    )
