"""Parsers for the JSON bodies of upstream responses.

A body looks like ``{"info": {"errorCode": ...}, "data": {"clickMonitorParamList": [{...}]}}``.
Parsing uses ``from_json``, which is too lenient for ingestion: like ``try_parse_json``, it ignores trailing
content after the first value and reformats unquoted numbers. A single regex scan detects typical bodies, which
have neither and are parsed directly (the fast path). Other bodies are preprocessed so that trailing content is
rejected and numbers keep their original formatting.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    md5,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from slotmetrics.functions.arrays import let

# Names defined by the upstream API: the item list key, the error code for an expired login, and the
# mapping from item field to column name.
ITEM_LIST_KEY = "clickMonitorParamList"
LOGIN_EXPIRED_CODE = "user_not_login"
ITEM_FIELDS = {
    "ds": "ds",
    "pid": "pid",
    "adzoneName": "slot_name",
    "qingqiupv": "requests",
    "activeRatioDf": "ratio",
    "effectPv": "impressions",
    "effectClk": "clicks",
    "estIncome": "revenue",
}

# Optional overrides from column name to JSON key, for services that use different keys.
FieldMapping = Mapping[str, str] | None

_ITEMS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: string' for name in ITEM_FIELDS.values())}>>"
)
_RENAMED_BODY_SCHEMA = (
    f"struct<info: struct<error_code: string>, data: struct<items: {_ITEMS_SCHEMA}>>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Group 1 captures everything before the next numeric value, skipping string literals; group 2 captures the number.
_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
)
# A key with Unicode escapes could decode to any of the known keys, so it is treated as a match.
_ESCAPED_KEY = r"\w*+(?:\\u\w++)++"
_SECTION_AS_STRING = rf'"(?:info|data|{ITEM_LIST_KEY}|{_ESCAPED_KEY})"\s*+:\s*+"'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_POSSIBLE_DUPLICATE_SECTION = (
    rf'(?s)"{_ESCAPED_KEY}"\s*+:|"(info|data|{ITEM_LIST_KEY})".*"\1"'
)
# Nesting levels: body, data, item list, item.
_FAST_PATH_DEPTH = 4
_JSON_TYPE_BY_FIRST_CHAR = {
    "_": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def item_keys(fields: FieldMapping = None) -> tuple[str, ...]:
    """Return the JSON key of each item column, in ``ITEM_FIELDS`` order."""
    keys = {column: key for key, column in ITEM_FIELDS.items()} | dict(fields or {})
    if not len(keys) == len(set(keys.values())) == len(ITEM_FIELDS):
        raise ValueError(
            f"fields must give different keys to columns among {', '.join(ITEM_FIELDS.values())}"
        )
    return tuple(keys.values())


def parse_response(body: Column, keys: Sequence[str] = tuple(ITEM_FIELDS)) -> Column:
    """Parse a response body into ``struct<info: struct<error_code>, data: struct<items>>``, or null if malformed.

    A well-formed body is a single strict JSON object in which ``info`` and ``data``, if present, are objects and
    the item list, if present, contains only objects. JSON null is treated as missing, and duplicate keys resolve to
    the last value. Non-string fields are returned as compact JSON, with numbers in their original formatting.
    """
    item_ddl = ", ".join(f"`{key.replace('`', '``')}`: string" for key in keys)
    fields_ddl = f"info: struct<errorCode: string>, data: struct<{ITEM_LIST_KEY}: array<struct<{item_ddl}>>>"
    key_pattern = "|".join(rf"\Q{key}\E" for key in ("errorCode", *keys))
    may_contain_numbers = body.rlike(
        rf'"(?=[^"]*+"\s*+:\s*+[-0-9\[{{])(?:{key_pattern}|{_ESCAPED_KEY})"'
    )

    def parse(text: Column) -> Column:
        def try_parse(acc: Column, is_first: Column) -> Column:
            prepared = when(is_first, text).when(
                text.rlike(_POSSIBLE_DUPLICATE_SECTION), _deduplicate_sections(text)
            )
            return coalesce(
                acc, _parse_json_object(prepared, fields_ddl).cast(_RENAMED_BODY_SCHEMA)
            )

        return aggregate(
            lit([True, False]), lit(None).cast(_RENAMED_BODY_SCHEMA), try_parse
        )

    def parse_preserving_numbers(marker: Column) -> Column:
        replacement = concat(lit('$1"'), marker, lit("<$2>"), marker, lit('"'))
        marked_body = regexp_replace(body, lit(_NEXT_NUMBER), replacement)
        parsed = let(when(marker.isNull(), body).otherwise(marked_body), parse)
        return let(
            parsed,
            lambda x: when(marker.isNull(), x).otherwise(_strip_markers(x, marker)),
        )

    # Quote numbers as strings before parsing, delimited by the body's own hash, which cannot occur in the body.
    slow_path = let(when(may_contain_numbers, md5(body)), parse_preserving_numbers)
    parsed = coalesce(
        _parse_fast_path(body, fields_ddl).cast(_RENAMED_BODY_SCHEMA), slow_path
    )
    return _null_unless(
        parsed, lambda x: x.data["items"].isNull() | forall(x.data["items"], isnotnull)
    )


def item_shapes(body: Column) -> Column:
    """Return the shape (keys and type codes) of each item in a well-formed body, for :func:`field_types`.

    Shapes have low cardinality: most items share one of a few.
    """
    # Prefix every string, including keys, with an underscore to distinguish "1" from 1 once both are read as strings.
    prefixed = regexp_replace(body, _JSON_STRING, '"_$1"')
    items = from_json(
        prefixed, f"_data struct<_{ITEM_LIST_KEY}: array<map<string, string>>>"
    )["_data"][f"_{ITEM_LIST_KEY}"]

    def get_shape(item: Column) -> Column:
        first_chars = transform(map_values(item), lambda value: substring(value, 1, 1))
        return struct(
            map_keys(item).alias("keys"),
            array_join(first_chars, "", "n").alias("initials"),
        )

    return transform(items, get_shape)


def field_types(shape: Column) -> Column:
    """Convert an item shape to ``array<struct<field_name, json_type>>``. Duplicate keys resolve to the last value."""
    keys = shape["keys"]

    def describe_field(key: Column) -> Column:
        first_char = substr(shape.initials, -array_position(reverse(keys), key), lit(1))
        type_cases = (
            when(first_char == char, name)
            for char, name in _JSON_TYPE_BY_FIRST_CHAR.items()
        )
        json_type = coalesce(*type_cases, lit("number"))
        return struct(
            substr(key, lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    return transform(array_distinct(keys), describe_field)


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it meets the condition, otherwise null. Unlike ``when``, this evaluates it only once."""
    return get(F.filter(array(value), condition), 0)


def _parse_fast_path(body: Column, fields_ddl: str) -> Column:
    """Parse a valid body with no unquoted numbers and nothing outside its outer braces; otherwise return null."""
    # Only punctuation, whitespace, true, false and null may appear between strings and brackets.
    separator = r"[:, \t\r\ntruefalsn]*+"
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    content = f"{separator}(?:{string}{separator})*+"
    for _ in range(_FAST_PATH_DEPTH - 1):
        content = rf"{separator}(?:(?:{string}|[{{\[]{content}[}}\]]){separator})*+"
    is_eligible = body.rlike(rf"\A\{{{content}\}}[ \t\r\n]*+\z")
    parsed = from_json(
        body, f"struct<{fields_ddl}, corrupt: string>", _STRICT_JSON_OPTIONS
    )
    return when(
        is_eligible,
        let(parsed, lambda x: when(x.corrupt.isNull(), x.dropFields("corrupt"))),
    )


def _parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object.

    The text is wrapped in a three-element array between two sentinels that contain its hash. Input that closes
    the array early or adds elements is rejected, because it cannot forge the closing sentinel.
    """

    def parse(json_text: Column, digest: Column) -> Column:
        sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
        wrapped = concat(
            lit('{"list":['),
            sentinel,
            lit(","),
            json_text,
            lit(","),
            sentinel,
            lit("]}"),
        )
        envelope = from_json(
            wrapped,
            f"list array<struct<{fields_ddl}, seal: string>>, corrupt string",
            _STRICT_JSON_OPTIONS,
        )

        def is_valid(parsed: Column) -> Column:
            sentinels_match = (get(parsed.list, 0).seal == digest) & (
                get(parsed.list, 2).seal == digest
            )
            return parsed.corrupt.isNull() & (size(parsed.list) == 3) & sentinels_match

        return let(
            get(_null_unless(envelope, is_valid).list, 1),
            lambda value: value.dropFields("seal"),
        )

    return let(
        text,
        lambda json_text: let(md5(json_text), lambda digest: parse(json_text, digest)),
    )


def _strip_markers(parsed: Column, marker: Column) -> Column:
    marker_pattern = format_string('"?%1$s<|>%1$s"?', marker)

    def strip_field(text: Column) -> Column:
        return regexp_replace(text, marker_pattern, "")

    def strip_item(item: Column) -> Column:
        return struct(
            *(strip_field(item[name]).alias(name) for name in ITEM_FIELDS.values())
        )

    with_error_code = parsed.withField(
        "info.error_code", strip_field(parsed.info.error_code)
    )
    return with_error_code.withField(
        "data.items", transform(parsed.data["items"], strip_item)
    )


def _deduplicate_sections(body: Column) -> Column:
    """Rebuild a body from the last value of each section, so that an invalid earlier duplicate cannot fail parsing."""
    # Read sections as raw JSON. The "!" prefix stops a string such as "{}" from being mistaken for an object.
    sections = _parse_json_object(
        regexp_replace(body, _SECTION_AS_STRING, "$0!"), "info: string, data: string"
    )

    def format_field(key: str, json_text: Column) -> Column:
        return concat(lit(f'"{key}":'), coalesce(json_text, lit("null")))

    def rebuild(parsed: Column) -> Column:
        items = format_field(
            ITEM_LIST_KEY,
            from_json(parsed.data, f"{ITEM_LIST_KEY} string")[ITEM_LIST_KEY],
        )
        data = when(
            parsed.data.startswith("{"), concat(lit("{"), items, lit("}"))
        ).otherwise(parsed.data)
        return concat(
            lit("{"),
            format_field("info", parsed.info),
            lit(","),
            format_field("data", data),
            lit("}"),
        )

    return get(transform(array_compact(array(sections)), rebuild), 0)
