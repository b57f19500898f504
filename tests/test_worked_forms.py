"""Tests for settings, client data and individual ingest steps, using synthetic rows and hand-computed results."""

import json
from datetime import date, datetime

import pytest

from slotmetrics.plans import accounts, audits, ingest, routines
from tests.builders import RULES, STARTED, body, make_fact, item, response
from tests.comparing import collect_rows

SLOTS = [(1, 1, " b"), (1, 0, "a"), (1, 2, ""), (2, 0, "c")]
FORMS = [
    (2, "update_ad_slots", "x\r\n\r\nx\n"),
    (2, "update_ad_slots", None),
    (1, "update_email_recipients", " a@x.test\u3000\r\nno address\nA@x.test\na@x.test"),
    (1, "update_email_recipients", "nobody"),
    (2, "update_email_recipients", "b@x.test"),
    (2, "reset_email_recipients", None),
    (1, "update_query_days", "007"),
    (1, "update_query_days", "31"),
]
# Post IDs decrease as timestamps increase; the timestamp determines the order in which posts apply.
POSTS = [
    (9 - hour, account, datetime(2025, 4, 1, hour), *form)
    for hour, (account, *form) in enumerate(FORMS)
]
URLS = [
    (1, 2, "https://shop.test/"),
    (1, 1, "HTTPS://me@Ads.Example.CO.UK:8080/?from=market.example"),
    (1, 0, None),
    (2, 0, "SHOP.TEST"),
    (2, 1, "http://192.0.2.7#top"),
]


@pytest.fixture
def run(spark, data):
    data(slots=SLOTS, setting_posts=POSTS, tab_urls=URLS, publisher_rules=RULES)
    return lambda job, **tables: job(spark, data(**tables))


def test_posted_slot_list_replaces_default_and_keeps_blanks_and_duplicates(run):
    posted_slots = [
        (2, slot_pos, pid, 9) for slot_pos, pid in enumerate(["x", "", "x", ""])
    ]
    assert collect_rows(run(accounts.current_slot_lists)) == [
        (1, 0, "a", None),
        (1, 1, " b", None),
        (1, 2, "", None),
        *posted_slots,
    ]
    assert collect_rows(run(accounts.slot_list_text)) == [
        (1, "a\n b\n", 3),
        (2, "c", 1),
    ]


def test_rejected_posts_leave_settings_unchanged(run):
    assert collect_rows(run(accounts.current_recipients)) == [
        (1, "a@x.test, A@x.test", 2, 1),
        (2, "reports@example.com", 1, 0),
    ]
    assert collect_rows(run(accounts.current_lookback)) == [
        (1, 7, "2025-04-07", 1),
        (2, 1, "2025-04-13", 0),
    ]
    rejected_posts = collect_rows(
        run(accounts.refused_setting_posts), "post_id", "reason"
    )
    assert rejected_posts == [
        (2, "invalid_look_back"),
        (6, "no_valid_address"),
        (8, "missing_field"),
    ]


def test_request_plan_uses_per_account_slot_list_and_lookback(run):
    plan = run(ingest.request_plan).orderBy("run_id", "slot_pos").collect()
    expected = [(1, "2025-04-07", pid) for pid in ("a", " b", "")] + [
        (2, "2025-04-13", pid) for pid in ("x", "", "x", "")
    ]
    assert [(row.account_id, str(row.request_day), row.pid) for row in plan] == expected
    assert [
        (row.account_id, *list(json.loads(row.payload).values())[:2]) for row in plan
    ] == expected
    assert {(row.run_id, row.started) for row in plan} == {
        (1744632900 * 10**9 + rank, STARTED) for rank in (0, 1)
    }


def test_extracts_base_domains_and_first_matching_url(run):
    expected_domains = [
        (None, None),
        ("ads.example.co.uk", "co.uk"),
        ("shop.test",) * 2,
        (None, None),
        ("192.0.2.7", "2.7"),
    ]
    assert [
        row[2:] for row in collect_rows(run(accounts.url_base_domains))
    ] == expected_domains
    assert collect_rows(run(accounts.first_matching_url)) == [URLS[1]]


def test_incomplete_session_pairs_are_skipped(run):
    pairs = [
        (1, 2, "c", ""),
        (1, 0, "a", "1"),
        (1, 1, "b", None),
        (1, 3, "a", "x=y;"),
        (2, 0, None, "v"),
    ]
    assert collect_rows(run(accounts.session_pair_strings, session_pairs=pairs)) == [
        (1, "a=1; c=; a=x=y;", 3)
    ]


def test_classification_and_field_drift_deduplicate_responses(run):
    expired_login = response(
        1, 0, body({"a": 1, "b": None}, {"a": "1"}, error_code="user_not_login")
    )
    response_args = [
        (body({"a": 2}), "timeout"),
        ("[]", None),
        ("{}", None),
        (body({"a": 3}, {}), None),
    ]
    responses = [
        expired_login,
        expired_login,
        *(
            response(1, slot_pos, *args)
            for slot_pos, args in enumerate(response_args, 1)
        ),
    ]
    assert [
        row[3:]
        for row in collect_rows(run(audits.classify_responses, responses=responses))
    ] == [
        ("not_logged_in", "user_not_login", 2),
        ("transport_error", None, 0),
        ("malformed", None, 0),
        ("empty", None, 0),
        ("ok", None, 2),
    ]
    expected_drift = [
        ("a", "number", 2, 0.5),
        ("a", "string", 1, 0.25),
        ("b", "null", 1, 0.25),
    ]
    assert collect_rows(run(audits.response_field_drift)) == [
        (STARTED.date(), *field) for field in expected_drift
    ]


def test_report_includes_fetched_metrics(run):
    fetched_response = response(
        1, 0, body(item("a", "20250413", effectClk="7")), pid="a", day=date(2025, 4, 13)
    )
    facts = [
        make_fact(1, "20250413", "z"),
        make_fact(2, "20250413", "a"),
        make_fact(3, "20250314"),
    ]
    assert collect_rows(
        run(routines.fetch_load_report, slot_facts=facts, responses=[fetched_response])
    ) == [
        (
            0,
            "detail",
            "2025/04/13",
            "z",
            "alpha_feed",
            "100",
            "50.00%",
            "10",
            "1",
            "1.5",
        ),
        (
            1,
            "detail",
            "2025/04/13",
            "a",
            "alpha_feed",
            "200",
            "50.00%",
            "20",
            "7",
            "2.5",
        ),
        (
            2,
            "subtotal",
            "2025/04/13",
            "TOTAL",
            "alpha",
            "300",
            "50.00%",
            "30",
            "8",
            "4.00",
        ),
        (3, "separator", *[""] * 8),
    ]
