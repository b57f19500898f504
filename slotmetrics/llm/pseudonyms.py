"""Format-preserving pseudonymisation of PII, using only built-in functions and no shuffle.

Each value is validated, parsed as a mixed-radix number, permuted with a key, and written back in its original
format. As a result, a pseudonym is as valid as its original, equal values get equal pseudonyms regardless of
formatting, distinct values never collide, and the mapping is reversible with the key.
"""

import os
import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    flatten,
    floor,
    format_string,
    get,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from slotmetrics.functions.arrays import let
from slotmetrics.functions.reuse import built_once
from slotmetrics.llm.alphabets import read_symbol, write_symbol
from slotmetrics.llm.date_layouts import DATE_PATTERN, parse_date, format_date_like
from slotmetrics.llm.feistel import permute, mixed_radix_digit
from slotmetrics.llm.frames import unique_column_name
from slotmetrics.llm.spans import make_struct, replace_matches, prefix_scan

KEY_ENV_VAR = "SLOTMETRICS_PSEUDONYM_KEY"
_SAMPLE_DATA_KEY = "sample tables only"

# The two radices multiply to 73,049, the number of days in the years 1900 to 2099.
_FIRST_DAY, _DAY_SIZES = "1900-01-01", (17, 4297)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_UNISSUED_SSN_AREA = 666
_ISO_DATE = r"(?:19|20)\d\d-\d\d-\d\d"
_DATE_RANGE = f"{_ISO_DATE}-{_ISO_DATE}"
# A sequence of four-digit groups longer than a card number, and the prefixes that card networks issue.
_DIGIT_GROUPS = r"\d{4}(?: \d{4}){4,}(?![/@])"
_CARD_PREFIX = "[3-6]|2[2-7]"
_HEXTET = "[0-9A-Fa-f]{1,4}"
# Thai, Japanese and Chinese put no space between an email address and the preceding text.
_UNSPACED_SCRIPTS = r"[\u0E00-\u0E7F\u3000-\u30FF\u4E00-\u9FFF]"
# IBAN lengths (ISO 13616), mapped to the European countries that use them.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "UA",
    31: "MT",
}


@dataclass(frozen=True)
class _PiiFormat:
    """Defines how a PII type is matched, validated, parsed into mixed-radix digits, and formatted with new digits."""

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def get_pseudonym_key() -> str:
    """Return the key from the environment, falling back to a publicly known key suitable only for sample data."""
    if not os.environ.get(KEY_ENV_VAR):
        warnings.warn(
            f"{KEY_ENV_VAR} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return os.environ.get(KEY_ENV_VAR) or _SAMPLE_DATA_KEY


def pseudonymise(
    documents: DataFrame, key: str, text: str = "text", day_first: bool = False
) -> DataFrame:
    """Replace PII in the text, and add a ``pii`` column with the ``kind``, ``start`` and ``end`` of each value.

    The kinds are ``email``, ``phone``, ``ssn``, ``date``, ``ipv4``, ``ipv6``, ``card`` and ``iban``. Letters in an
    email address are replaced within the same script. Numbers that fail validation are left unchanged. In a longer
    sequence of four-digit groups, each group is tried as the start of a card number. Only dates with a month name or
    without leading zeros can change length. Each date format has one interpretation: 03/07/1985 is month-first unless
    ``day_first`` is set, and 03-07-1985 is day-first. 12-25-1985 is therefore not a valid date and is left unchanged.

    Offsets are zero-based, end-exclusive code point positions in the new text. Null text stays null and has no spans.
    Rows are processed independently, so duplicates are preserved. The query plan exposes a digest equivalent to the
    key, so protect plans and event logs as you would the key itself.
    """
    return _with_replaced_text(
        documents, text, _replace_pii(text, key, day_first, False)
    )


def depseudonymise(
    documents: DataFrame, key: str, text: str = "text", day_first: bool = False
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same ``key`` and ``day_first`` setting.

    A date's formatting may differ when its pseudonym is ambiguous: 11/23/1950 does not show whether the original had
    leading zeros, nor 3 May 1950 whether its month was abbreviated. All values round-trip, with one exception: if a
    card number directly follows a four-digit group that could also start a card, one pseudonym in ten is misparsed
    as starting at that group.
    """
    return _with_replaced_text(
        documents, text, _replace_pii(text, key, day_first, True)
    )


def _with_replaced_text(
    documents: DataFrame, text: str, replacement: Column
) -> DataFrame:
    temp_col = unique_column_name(documents, "replaced")
    result = col(temp_col)
    return (
        documents.withColumn(temp_col, replacement)
        .withColumns({text: result["text"], "pii": result["pii"]})
        .drop(temp_col)
    )


@built_once
def _replace_pii(text_column: str, key: str, day_first: bool, inverse: bool) -> Column:
    """Return a struct of the rewritten ``text`` and its ``pii`` spans."""
    text = col(text_column)
    formats = _FORMATS | {"date": _date_pii_format(day_first)}

    def dispatch_by_kind(kind: Column, func: Callable[[_PiiFormat], Column]) -> Column:
        return coalesce(
            *(when(kind == name, func(fmt)) for name, fmt in formats.items())
        )

    def classify(value: Column) -> Column:
        matched_kinds = (
            when(value.rlike(rf"\A(?:{fmt.pattern})\z"), name)
            for name, fmt in formats.items()
        )
        valid_kind = let(
            coalesce(*matched_kinds),
            lambda kind: when(
                dispatch_by_kind(kind, lambda fmt: fmt.is_valid(value)), kind
            ),
        )
        return make_struct(value=value, kind=valid_kind)

    def replace_segment(segment: Column) -> Column:
        value, kind = segment["value"], segment["kind"]
        permuted = permute(
            dispatch_by_kind(kind, lambda fmt: fmt.read(value)), key, kind, inverse
        )
        formatted = let(
            permuted,
            lambda new: dispatch_by_kind(kind, lambda fmt: fmt.write(value, new)),
        )
        return make_struct(
            value=when(kind.isNull(), value).otherwise(formatted), kind=kind
        )

    def build_segments(gap: Column, match: Column) -> Column:
        replaced = transform(
            transform(_split_candidates(match), classify), replace_segment
        )
        return array_prepend(
            replaced, make_struct(value=gap, kind=lit(None).cast("string"))
        )

    matches = regexp_extract_all(text, lit(_PII_PATTERN), 0)
    segments = flatten(zip_with(split(text, _PII_PATTERN), matches, build_segments))
    # Prefilter: every PII value contains a digit or an @ sign, which is much cheaper to search for.
    return when(text.rlike("[0-9@]"), let(segments, _join_segments)).otherwise(
        make_struct(text=text, pii=array())
    )


def _split_candidates(match: Column) -> Column:
    """Split a match into candidate PII values and the text between them."""
    return (
        when(match.isNull(), array())
        .when(
            match.rlike(rf"\A{_DATE_RANGE}\z"),
            regexp_extract_all(match, lit(f"{_ISO_DATE}|-"), 0),
        )
        .when(
            match.rlike(rf"\A{_DIGIT_GROUPS}\z"),
            let(split(match, " "), _split_card_numbers),
        )
        .otherwise(array(match))
    )


def _split_card_numbers(groups: Column) -> Column:
    """Split a sequence of four-digit groups around each card number. If validation fails, try the next group."""

    def candidate_at(index: Column) -> Column:
        return concat_ws(" ", *(get(groups, index + offset) for offset in range(4)))

    def append_card_start(starts: Column, index: Column) -> Column:
        no_overlap = index >= coalesce(try_element_at(starts, lit(-1)) + 4, lit(0))
        is_card = groups[index].rlike(rf"\A(?:{_CARD_PREFIX})") & _passes_luhn(
            candidate_at(index)
        )
        return when(no_overlap & is_card, array_append(starts, index)).otherwise(starts)

    def split_at_cards(starts: Column) -> Column:
        def add_delimiters(group: Column, index: Column) -> Column:
            prefix, suffix = (
                when(array_contains(starts, start), "|") for start in (index, index - 3)
            )
            return concat_ws("", prefix, group, suffix)

        return split(array_join(transform(groups, add_delimiters), " "), r"\|")

    candidate_starts = sequence(lit(0), size(groups) - 4)
    return let(
        aggregate(candidate_starts, array().cast("array<int>"), append_card_start),
        split_at_cards,
    )


def _join_segments(pieces: Column) -> Column:
    """Return a struct of the concatenated ``text`` and the ``pii`` spans of the segments that have a kind."""

    def to_span(segment: Column, end: Column) -> Column:
        return make_struct(
            kind=segment["kind"], start=end - F.length(segment["value"]), end=end
        )

    end_offsets = prefix_scan(
        transform(pieces, lambda segment: F.length(segment["value"])),
        lambda acc, x: acc + x,
    )
    spans = F.filter(
        zip_with(pieces, end_offsets, to_span), lambda span: span["kind"].isNotNull()
    )
    return make_struct(text=array_join(pieces["value"], ""), pii=spans)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, r"\d", digits.cast("array<string>"))


def _replace_last_digits(value: Column, new: Column) -> Column:
    digits = _extract_numbers(value)
    return _replace_digits(
        value, concat(F.slice(digits, 1, size(digits) - size(new)), new)
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = transform(
        reverse(digits),
        lambda digit, index: when((index % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    return aggregate(doubled, lit(0), lambda acc, digit: acc + digit)


def _passes_luhn(value: Column) -> Column:
    return _luhn_sum(_extract_numbers(value)) % 10 == 0


def _parse_card(value: Column) -> Column:
    """Parse all digits except the first (the network) and the check digit. A prefix of 22 to 27 stays in that range."""

    def encode_digit(digit: Column, index: Column) -> Column:
        second_digit = (
            when(digit < 2, mixed_radix_digit(digit, 0, 2))
            .when(digit < 8, mixed_radix_digit(digit, 2, 6))
            .otherwise(mixed_radix_digit(digit, 8, 2))
        )
        return when((index == 0) & value.startswith("2"), second_digit).otherwise(
            mixed_radix_digit(digit, 0, 10)
        )

    return let(
        _extract_numbers(value),
        lambda digits: transform(F.slice(digits, 2, size(digits) - 2), encode_digit),
    )


def _format_card(value: Column, new: Column) -> Column:
    payload = concat(F.slice(_extract_numbers(value), 1, 1), new)
    return _replace_digits(
        value, array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), 10))
    )


def _iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs of the given length, either unspaced or in groups of four."""
    num_groups, remainder = divmod(length - 4, 4)
    spaced = rf"(?: [A-Z\d]{{4}}){{{num_groups}}}" + (
        rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    )
    return rf"(?:{'|'.join(countries.split())})\d\d(?:[A-Z\d]{{{length - 4}}}|{spaced})"


def _with_iban_check_digits(value: Column) -> Column:
    """Return the IBAN with its mod-97 check digits recomputed. Letters map to the values 10 to 35."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    symbols = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return format_string(
        "%s%02d%s", country, 98 - aggregate(numbers, lit(0), update_remainder), account
    )


def _parse_iban(value: Column) -> Column:
    """Parse the digits after the two check digits. Letters identify the country and often the bank, and are kept."""
    return _to_base10_digits(_extract_numbers(substr(value, lit(5))))


def _format_iban(value: Column, new: Column) -> Column:
    return _with_iban_check_digits(_replace_last_digits(value, new))


def _to_base10_digits(digits: Column) -> Column:
    return transform(digits, lambda digit: mixed_radix_digit(digit, 0, 10))


def _parse_phone(value: Column) -> Column:
    """Parse the ten digits of a North American number. For others, skip the first three, which hold the country code."""

    def encode_nanp_digit(digit: Column, index: Column) -> Column:
        is_leading = (index == 0) | (index == 3)
        return (
            when(~is_leading, mixed_radix_digit(digit, 0, 10))
            .when(digit < 2, mixed_radix_digit(digit, 0, 2))
            .otherwise(mixed_radix_digit(digit, 2, 8))
        )

    international = when(
        value.rlike(r"\A\+[2-9]"),
        _to_base10_digits(F.slice(_extract_numbers(value), 4, 15)),
    )
    return international.otherwise(
        transform(F.slice(_extract_numbers(value), -10, 10), encode_nanp_digit)
    )


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[part] for part in range(3))
    area_rank = area - (area > _UNISSUED_SSN_AREA).cast("int")
    return array(
        mixed_radix_digit(area_rank, 1, 898),
        mixed_radix_digit(group, 1, 99),
        mixed_radix_digit(serial, 1, 9999),
    )


def _format_ssn(_: Column, new: Column) -> Column:
    return format_string(
        "%03d-%02d-%04d",
        new[0] + (new[0] >= _UNISSUED_SSN_AREA).cast("int"),
        new[1],
        new[2],
    )


def _date_pii_format(day_first: bool) -> _PiiFormat:
    low_radix, high_radix = _DAY_SIZES

    def read(value: Column) -> Column:
        day_offset = date_diff(parse_date(value, day_first), lit(_FIRST_DAY))
        return let(
            day_offset,
            lambda days: array(
                mixed_radix_digit(days % low_radix, 0, low_radix),
                mixed_radix_digit(floor(days / low_radix), 0, high_radix),
            ),
        )

    def write(value: Column, new: Column) -> Column:
        return format_date_like(
            date_add(lit(_FIRST_DAY).cast("date"), new[0] + new[1] * low_radix),
            value,
            day_first,
        )

    return _PiiFormat(
        DATE_PATTERN,
        read,
        write,
        lambda value: parse_date(value, day_first).isNotNull(),
    )


def _parse_ipv4(value: Column) -> Column:
    def encode_preserving_length(octet: Column) -> Column:
        below_100 = when(octet < 10, mixed_radix_digit(octet, 0, 10)).when(
            octet < 100, mixed_radix_digit(octet, 10, 90)
        )
        return below_100.otherwise(mixed_radix_digit(octet, 100, 156))

    return transform(_extract_numbers(value, r"\d+"), encode_preserving_length)


def _format_ipv4(_: Column, new: Column) -> Column:
    return array_join(new.cast("array<string>"), ".")


# Zeros are preserved, so an address gets the same pseudonym regardless of zero compression.
_IPV6_SYMBOL = "[1-9A-Fa-f]"


def _is_ipv6(value: Column) -> Column:
    """Validate an IPv6 candidate. Two digit-only groups, as in 1000::2, are rejected as a likely array slice."""
    num_groups = regexp_count(value, lit(_HEXTET))
    return (
        value.rlike(r"\d")
        & ((num_groups > 2) | value.rlike("[A-Fa-f]"))
        & ((num_groups < 8) | ~value.contains("::"))
    )


def _parse_ipv6(value: Column) -> Column:
    def encode_preserving_char_class(symbol: Column) -> Column:
        code = F.ascii(lower(symbol))
        return when(code < ord("a"), mixed_radix_digit(code, ord("1"), 9)).otherwise(
            mixed_radix_digit(code, ord("a"), 6)
        )

    return transform(
        regexp_extract_all(value, lit(_IPV6_SYMBOL), 0), encode_preserving_char_class
    )


def _format_ipv6(value: Column, new: Column) -> Column:
    def restore_case(original: Column, code: Column) -> Column:
        return char(code + F.ascii(original) - F.ascii(lower(original)))

    symbols = regexp_extract_all(value, lit(_IPV6_SYMBOL), 0)
    return replace_matches(value, _IPV6_SYMBOL, zip_with(symbols, new, restore_case))


# Matches the letters and digits of an email address, excluding its top-level domain.
_EMAIL_SYMBOL = r"[\p{L}\p{M}0-9](?=.*\.)"


def _parse_email(value: Column) -> Column:
    return transform(regexp_extract_all(value, lit(_EMAIL_SYMBOL), 0), read_symbol)


def _format_email(value: Column, new: Column) -> Column:
    symbols = regexp_extract_all(value, lit(_EMAIL_SYMBOL), 0)
    return replace_matches(value, _EMAIL_SYMBOL, zip_with(symbols, new, write_symbol))


_FORMATS = {
    "email": _PiiFormat(
        rf"[\p{{L}}\d._%+-](?:(?!(?<={_UNSPACED_SCRIPTS})[A-Za-z])[\p{{L}}\p{{M}}\d._%+-]){{0,63}}"
        r"@(?:[\p{L}\p{M}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _parse_email,
        _format_email,
    ),
    "phone": _PiiFormat(
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:1-)?(?:\(\d{3}\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}"
        rf"|[2-9]\d\d [2-9]\d\d \d{{4}}|\+[2-9](?:(?! (?:{DATE_PATTERN}))[ .()-]{{0,2}}\d){{8,14}}",
        _parse_phone,
        _replace_last_digits,
    ),
    "ssn": _PiiFormat(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _parse_ssn, _format_ssn
    ),
    "date": _date_pii_format(day_first=False),
    "ipv4": _PiiFormat(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _parse_ipv4, _format_ipv4),
    "ipv6": _PiiFormat(
        rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        _parse_ipv6,
        _format_ipv6,
        _is_ipv6,
    ),
    "card": _PiiFormat(
        r"\d{16}|[3-6]\d{12,18}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
        _format_card,
        _passes_luhn,
    ),
    "iban": _PiiFormat(
        "|".join(
            _iban_pattern(length, countries)
            for length, countries in _IBAN_COUNTRIES.items()
        ),
        _parse_iban,
        _format_iban,
        lambda value: _with_iban_check_digits(value) == value,
    ),
}
_NUMERIC_PATTERNS = [
    fmt.pattern for kind, fmt in _FORMATS.items() if kind not in ("email", "ipv6")
]
_NUMBER_PATTERN = "|".join([_DATE_RANGE, _DIGIT_GROUPS, *_NUMERIC_PATTERNS])
# A number only matches when it is not part of a word, a decimal fraction or a longer sequence of numbers.
_PII_PATTERN = (
    rf"(?:(?<![\p{{L}}\d._%+-])|(?<={_UNSPACED_SCRIPTS})(?=[A-Za-z]))(?=[^\s@]{{1,64}}+@){_FORMATS['email'].pattern}"
    rf"|(?<![\w:]){_FORMATS['ipv6'].pattern}(?!\w|[.:]\w|::)"
    r"|(?=[\d+(]|[A-Z](?:[A-Z]|[a-z]{2,8} )\d)(?<![A-Za-z\d])(?<!\d[.-])"
    rf"(?:{_NUMBER_PATTERN})(?![.-]\d)(?:(?![A-Za-z\d])|(?=T\d\d:))"
)
PII_TYPES = tuple(_FORMATS)
