"""Encode letters and digits of any script as mixed-radix digits, for substitution within the same alphabet.

A character's alphabet is one of the predefined ranges or, failing that, the characters of the same category in its
block of 128 code points, since Unicode groups a script's letters together. Cased letters are encoded as lowercase,
and their case is restored on decoding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    element_at,
    format_string,
    sequence,
    size,
    transform,
    when,
)

from slotmetrics.functions.arrays import let
from slotmetrics.llm.feistel import mixed_radix_digit

# First and last character of each range: digits, basic Latin, Russian, hiragana, katakana, Han and Hangul.
CHAR_RANGES = ("09", "az", "ая", "ぁゖ", "ァヺ", "\u4e00\u9fa5", "\uac00\ud7a3")
_NEIGHBOUR_COUNT = 128
_CHAR_RANGES_PATTERN = f"[{''.join(f'{first}-{last}' for first, last in CHAR_RANGES)}]"


def read_symbol(symbol: Column) -> Column:
    """Encode a character as a mixed-radix digit: its code point if in a predefined range, else its alphabet index."""

    def encode(folded: Column) -> Column:
        code = F.ascii(folded)
        range_cases = (
            when(
                code.between(ord(first), ord(last)),
                mixed_radix_digit(code, ord(first), ord(last) - ord(first) + 1),
            )
            for first, last in CHAR_RANGES
        )
        fallback = let(
            _similar_characters(folded),
            lambda chars: mixed_radix_digit(
                array_position(chars, folded), 1, size(chars)
            ),
        )
        return coalesce(*range_cases, fallback)

    return let(_fold_case(symbol), encode)


def write_symbol(old: Column, value: Column) -> Column:
    """Decode ``value`` to a character with the same alphabet and case as ``old``."""

    def decode(folded: Column) -> Column:
        decoded = when(
            folded.rlike(_CHAR_RANGES_PATTERN), _from_code_point(value)
        ).otherwise(element_at(_similar_characters(folded), value))
        return let(
            decoded, lambda char: when(folded == old, char).otherwise(F.upper(char))
        )

    return let(_fold_case(old), decode)


def _has_reversible_case(symbol: Column) -> Column:
    def is_case_pair(lower: Column, upper: Column) -> Column:
        matches_exactly_one = (symbol == lower) != (symbol == upper)
        return (
            matches_exactly_one & (F.lower(upper) == lower) & (F.upper(lower) == upper)
        )

    # Bind both cases first; otherwise Catalyst would simplify lower(upper(x)) to lower(x).
    return let(
        array(F.lower(symbol), F.upper(symbol)),
        lambda cases: is_case_pair(cases[0], cases[1]),
    )


def _fold_case(symbol: Column) -> Column:
    return when(_has_reversible_case(symbol), F.lower(symbol)).otherwise(symbol)


def _from_code_point(code: Column) -> Column:
    return format_string("%c", code)


def _similar_characters(folded: Column) -> Column:
    def classify(symbol: Column) -> Column:
        letter_category = when(~_has_reversible_case(symbol), "caseless").when(
            symbol == F.lower(symbol), "small"
        )
        is_other_letter = symbol.rlike(rf"(?!{_CHAR_RANGES_PATTERN})\p{{L}}")
        return when(symbol.rlike(r"\p{M}"), "mark").when(
            is_other_letter, letter_category
        )

    block_start = F.ascii(folded) - F.ascii(folded) % _NEIGHBOUR_COUNT
    block = transform(
        sequence(block_start, block_start + _NEIGHBOUR_COUNT - 1),
        lambda code: _from_code_point(code),
    )
    return F.filter(block, lambda char: classify(char) == classify(folded))
