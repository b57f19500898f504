"""Tests for response parsing and item validation. The malformed bodies are synthetic."""

import json
import random

from slotmetrics.analytics.loads import response_statuses, verdicts
from slotmetrics.functions.bodies import (
    ITEM_FIELDS,
    ITEM_LIST_KEY,
    field_types,
    item_shapes,
    parse_response,
)
from slotmetrics.operators.runs import build_run_records, run_statuses
from slotmetrics.schemas import RESPONSES_SCHEMA
from tests.builders import body, make_df, item, response
from tests.comparing import evaluate_column_function, collect_rows


def make_responses_df(spark, *bodies):
    return make_df(
        spark,
        [response(1, slot_pos, text) for slot_pos, text in enumerate(bodies)],
        RESPONSES_SCHEMA,
    )


def make_item_list_body(items_json):
    return f'{{"data": {{"{ITEM_LIST_KEY}": {items_json}}}}}'


def decode_in_python(text):
    """Return the error code and item fields of a response body, or None if it is malformed."""

    def get_section(parent, key, expected_type):
        value = expected_type() if parent.get(key) is None else parent[key]
        if not isinstance(value, expected_type):
            raise ValueError(key)
        return value

    def as_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    try:
        document = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
        items = get_section(get_section(document, "data", dict), ITEM_LIST_KEY, list)
        fields = [
            tuple(as_text(entry.get(name)) for name in ITEM_FIELDS) for entry in items
        ]
        return as_text(get_section(document, "info", dict).get("errorCode")), fields
    except (ValueError, AttributeError):
        return None


def test_parse_response_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(1)
    unquoted_values_body = make_item_list_body(
        '[{"ds": -1.50e+3, "pid": true, "x": 0}, {}]'
    )
    seeds = [
        body(item(), error_code="x"),
        unquoted_values_body,
        '{"info":{},"data":null}',
    ]
    tokens = [
        *"{}[]\",:\\ \n\t'0.e-/",
        "null",
        "NaN",
        '"data":',
        '"info":"{}",',
        '"ds":1.0,',
        f'"{ITEM_LIST_KEY}":7,',
        "",
    ]
    fuzzed_bodies = []
    for _ in range(20_000):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(tokens)
                + text[offset + rng.choice([0, 0, 1, 4]) :]
            )
        fuzzed_bodies.append(text)

    for text, decoded in zip(
        fuzzed_bodies, evaluate_column_function(spark, parse_response, fuzzed_bodies)
    ):
        actual = decoded and (
            decoded.info and decoded.info.error_code,
            (decoded.data and decoded.data["items"]) or [],
        )
        assert actual == decode_in_python(text), text


def test_nested_values_preserve_number_formatting(spark):
    values = [
        '{"pid":7}',
        "[1.50]",
        '[-0,1E+2,"3",{"ds":"a\\":4,","x":[true,null,0.10]}]',
    ]
    decoded = evaluate_column_function(
        spark,
        parse_response,
        [make_item_list_body(f'[{{"adzoneName": {value}}}]') for value in values],
    )
    assert [row.data["items"][0].slot_name for row in decoded] == values


def test_response_status_classification(spark):
    expected = {
        body(item()): ("ok", None, 1),
        body(item(), error_code="user_not_login"): (
            "not_logged_in",
            "user_not_login",
            1,
        ),
        body(error_code="USER_NOT_LOGIN"): ("empty", "USER_NOT_LOGIN", 0),
        '{"data": null, "info": {"errorCode": 4.0}}': ("empty", "4.0", 0),
        '{"data": "busy", "data": {"clickMonitorParamList": 0, "clickMonitorParamList": [{}]}}': (
            "ok",
            None,
            1,
        ),
        '{"data": {}, "data": "{}"}': ("malformed", None, 0),
        r'{"d\u0061ta": "{}"}': ("malformed", None, 0),
        r'{"\u0069nfo": {"error\u0043ode": 1.50}}': ("empty", "1.50", 0),
        make_item_list_body("[{}, null]"): ("malformed", None, 0),
        body(item()) + "<html>": ("malformed", None, 0),
        body(item()) + '],"x":[1': ("malformed", None, 0),
        body(item()) + '],"sealed":true} <html>': ("malformed", None, 0),
        body(item()) + ',{"seal":""}]} <html>': ("malformed", None, 0),
        '{}],"x":[': ("malformed", None, 0),
        '{}],"list":[{},{}': ("malformed", None, 0),
        make_item_list_body('[{"pid": 1, 2: 3}]'): ("malformed", None, 0),
        '{"seal": [], "info": {"errorCode": {"errorCode": 1e3}}}': (
            "empty",
            '{"errorCode":1e3}',
            0,
        ),
        "": ("malformed", None, 0),
        None: ("malformed", None, 0),
    }
    assert [
        row[3:]
        for row in collect_rows(response_statuses(make_responses_df(spark, *expected)))
    ] == [*expected.values()]


def test_unquoted_numbers_keep_formatting_and_last_duplicate_key_wins(spark):
    text = make_item_list_body(
        '[{"ds": 20250330, "pid": "a", "pid": "b", "estIncome": 12345678.50, "effectPv": 1e3, "PID": "c"}]'
    )
    actual = collect_rows(
        verdicts(make_responses_df(spark, text)),
        "ds",
        "pid",
        "revenue",
        "impressions",
        "verdict",
    )
    assert actual == [("20250330", "b", "12345678.50", "1e3", "accepted")]


def test_bad_ratio_rejects_rest_of_response_while_other_errors_reject_one_item(spark):
    items = [
        item(activeRatioDf="0.12345"),
        item(pid=None, activeRatioDf=""),
        item(adzoneName="x" * 256, ds="bad", activeRatioDf=None),
        item(ds="2025-03-30"),
        item(pid=None, activeRatioDf=" "),
        item(),
    ]
    validated_df = verdicts(make_responses_df(spark, body(*items), body(item())))
    assert [
        row[2:]
        for row in collect_rows(validated_df, "slot_pos", "item_pos", "rate", "verdict")
    ] == [
        ("12.35%", "accepted"),
        ("0.00%", "missing_key"),
        ("0.00%", "too_long"),
        ("50.00%", "bad_day"),
        (None, "bad_ratio"),
        ("50.00%", "after_bad_ratio"),
        ("50.00%", "accepted"),
    ]


def test_field_types_classifies_quoted_literals_as_strings(spark):
    text = make_item_list_body(
        r'[{"a": "1", "b": 1e999, "c": "{}", "d": {"x": 1, "x": 2}, "e\"": "true", "f": [], "a": null}]'
    )
    duplicate_keys_body = text.replace(
        '"data": {', f'"data": 1, "data": {{"{ITEM_LIST_KEY}": [{{"z": 1}}, 2], '
    )
    fields = [
        ("a", "null"),
        ("b", "number"),
        ("c", "string"),
        ("d", "object"),
        ('e"', "string"),
        ("f", "array"),
    ]
    assert evaluate_column_function(
        spark, lambda col: field_types(item_shapes(col)[0]), [text, duplicate_keys_body]
    ) == [fields, fields]


def test_run_fails_only_on_transport_error(spark):
    expired_login = response(1, 0, body(error_code="user_not_login"))
    responses = [
        expired_login,
        expired_login,
        response(2, 5, None, "refused"),
        response(2, 3, body(), "timeout"),
        response(2, 0, ""),
    ]
    assert collect_rows(
        run_statuses(
            build_run_records(make_df(spark, responses, RESPONSES_SCHEMA))
        ).drop("source", "finished")
    ) == [
        (1, 1, "2025-04-14 12:15:00", 1, "ok"),
        (2, 1, "2025-04-14 12:15:00", 3, "failed: timeout"),
    ]
