"""Edge-case tests for trend and audit jobs, using small inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest

from slotmetrics.plans import audits, reports, trends
from tests.builders import RULES, STARTED, body, make_fact, item, response
from tests.comparing import collect_rows

# Report cutoff for 2025-03-30 data (the next day's report time), in epoch seconds.
DEADLINE = 1743424200


def march_date(day, *time):
    return datetime(2025, 3, day, *time) if time else date(2025, 3, day)


def make_daily_facts(pid, revenue_by_day, id_offset=0):
    """Build one fact for each day of March in `revenue_by_day`."""
    return [
        make_fact(id_offset + day, f"202503{day:02}", pid, revenue=revenue)
        for day, revenue in revenue_by_day.items()
    ]


@pytest.fixture
def run(spark, data):
    return lambda job, **tables: job(spark, data(**{"publisher_rules": RULES} | tables))


def test_rollup_truncates_counts_once_per_grain(run):
    facts = [
        make_fact(1, "20250228", clicks="0.6"),
        make_fact(2, "20250301", clicks="99"),
        make_fact(3, "20250301", clicks="0.6"),
    ]
    result = run(trends.monthly_publisher_rollup, slot_facts=facts).filter(
        "publisher = 'ALL'"
    )
    expected = [("2025-02", 1, 1, 0), ("2025-03", 1, 1, 0), ("ALL", 1, 2, 1)]
    assert (
        collect_rows(result, "report_month", "slot_count", "fact_count", "clicks")
        == expected
    )


def test_ratios_use_only_facts_with_valid_numerator_and_denominator(run):
    facts = [
        make_fact(1, clicks="3"),
        make_fact(2, pid="s2", impressions="junk", rate="10%"),
        make_fact(3, "20250331", requests="0"),
    ]
    result = run(trends.publisher_efficiency, slot_facts=facts).drop("publisher")
    assert collect_rows(result) == [
        (march_date(24), 0.1, 0.3, 150, 30, 40),
        (march_date(31), None, 0.1, 150, 50, 50),
    ]


def test_slot_with_non_numeric_revenue_counts_as_retained(run):
    facts = (
        make_daily_facts("kept", {23: "5", 24: "junk"})
        + make_daily_facts("lost", {17: "2"}, 100)
        + make_daily_facts("new", {30: "7"}, 200)
    )
    assert collect_rows(run(trends.publisher_week_change, slot_facts=facts))[-1] == (
        march_date(24),
        "alpha",
        7,
        7,
        7,
        2,
        -5,
        1,
        1,
    )


def test_fact_contributes_to_31_trailing_windows(run):
    dates = collect_rows(
        run(trends.trailing_publisher_totals, slot_facts=[make_fact(1, "20250201")]),
        "report_date",
    )
    assert (len(dates), dates[0], dates[-1]) == (
        31,
        (date(2025, 2, 1),),
        (march_date(3),),
    )


def test_top_slots_break_ties_by_pid_and_compute_share_of_overall_revenue(run):
    facts = [
        make_fact(fact_id, pid=pid, revenue="1")
        for fact_id, pid in enumerate("tsrqponmlkjihgfedcba")
    ]
    result = run(
        trends.top_slots, slot_facts=[*facts, make_fact(99, pid="A", revenue="junk")]
    )
    assert collect_rows(result, "place", "pid", "revenue_share") == [
        (*pair, 0.05) for pair in enumerate("abcdefghij", 1)
    ]


def test_site_totals_group_invalid_pids_and_break_ties_by_publisher_name(run):
    name_by_pid = {
        "mm_01_2_3": "bravo",
        "mm_01_2_4": "alpha",
        "MM_01_2_5": None,
        "mm_01_2_6\n": None,
    }
    facts = [
        make_fact(fact_id, pid=pid, name=name)
        for fact_id, (pid, name) in enumerate(name_by_pid.items())
    ]
    actual = [
        row[:5]
        for row in collect_rows(run(trends.member_site_totals, slot_facts=facts))
    ]
    assert actual == [
        ("01", "2", 2, 2, "alpha"),
        ("invalid", "invalid", 2, 1, "unknown"),
    ]


def test_rolling_week_window_uses_calendar_days(run):
    result = run(
        trends.slot_rolling_week,
        slot_facts=make_daily_facts("s1", {1: "1", 2: "2", 5: "junk", 8: "8"}),
    )
    assert collect_rows(result)[-1] == ("s1", march_date(8), 8, 10, 2, 5, 7)


def test_alerts_require_seven_days_of_history_and_use_exclusive_thresholds(run):
    revenue_by_day = dict.fromkeys(range(1, 7), "10") | {
        7: "99",
        8: "20",
        9: "5",
        10: "4",
        11: "21",
    }
    result = run(
        trends.slot_revenue_alerts, slot_facts=make_daily_facts("s1", revenue_by_day)
    )
    assert collect_rows(result) == [
        ("s1", march_date(10), "drop", 4, 10, 9),
        ("s1", march_date(11), "spike", 21, 10, 10),
    ]


def test_activity_spans_split_on_missing_days_but_not_duplicates(run):
    facts = make_daily_facts("s1", {1: "1", 2: "9", 4: "junk"}) + make_daily_facts(
        "s1", {2: "2"}, 100
    )
    expected = [
        ("s1", march_date(1), march_date(2), 2, None, 3),
        ("s1", march_date(4), march_date(4), 1, 1, 0),
    ]
    assert collect_rows(run(trends.slot_activity_spans, slot_facts=facts)) == expected


def test_reverted_slot_name_starts_new_version(run):
    facts = [
        make_fact(day, f"2025030{day}", name=name)
        for day, name in {1: None, 5: None, 6: "bravo", 9: None}.items()
    ]
    assert collect_rows(run(trends.slot_name_history, slot_facts=facts)) == [
        ("s1", 1, None, "unknown", march_date(1), march_date(6), 2),
        ("s1", 2, "bravo", "bravo", march_date(6), march_date(9), 1),
        ("s1", 3, None, "unknown", march_date(9), None, 1),
    ]


def test_login_outage_ends_on_successful_response_but_not_on_malformed_run(run):
    login_error_body = body(error_code="user_not_login")
    response_args = [
        (1, 0, login_error_body),
        (2, 0, ""),
        (3, 0, login_error_body),
        (3, 0, login_error_body),
        (4, 0, login_error_body),
        (4, 1, body()),
    ]
    result = run(
        audits.login_outages, responses=[response(*args) for args in response_args]
    )
    assert collect_rows(result) == [(1, 1, STARTED, STARTED, 2, 2, 1)]


def test_run_exactly_at_report_time_counts_as_missed(run):
    run_log = [
        (1, 1, march_date(28, 12, 15), "ok"),
        (2, 1, march_date(29, 12, 29, 59), "OK"),
        (3, 1, march_date(30, 12, 30), "ok"),
    ]
    late_run_time = march_date(30, 12, 30)
    expected = [
        (1, march_date(29), "failed", late_run_time),
        (1, march_date(30), "no_run", late_run_time),
        (1, march_date(31), "no_run", None),
    ]
    assert collect_rows(run(audits.missed_runs, run_log=run_log)) == expected


def test_only_days_between_two_facts_are_gaps(run):
    slots = [(1, 0, "s1"), (1, 1, "s1"), (1, 2, "")]
    result = run(
        audits.missing_day_requests,
        slots=slots,
        slot_facts=make_daily_facts("s1", {27: "junk", 29: "1"}),
    )
    assert (result.count(), collect_rows(result.filter("is_gap"))) == (
        28,
        [(1, "s1", march_date(28), 3, True)],
    )


def test_slot_list_changes_ignore_order_but_detect_whitespace(run):
    posts = [
        (post_id, 1, STARTED, "update_ad_slots", text)
        for post_id, text in enumerate(["b\r\na\n\na", None, "a\nb "])
    ]
    result = run(
        audits.slot_list_changes, slots=[(1, 0, "a"), (1, 1, "b")], setting_posts=posts
    )
    assert collect_rows(result, "post_id", "pid", "change_kind") == [
        (2, "b", "removed"),
        (2, "b ", "added"),
    ]


def test_valid_lookback_takes_effect_at_post_timestamp(run):
    settings = [
        (STARTED, "015"),
        (STARTED, "31"),
        (STARTED.replace(microsecond=1), "2"),
    ]
    posts = [
        (post_id, 1, posted_at, "update_query_days", text)
        for post_id, (posted_at, text) in enumerate(settings)
    ]
    result = run(
        audits.run_lookback_audit,
        responses=[response(7, 0, body())],
        setting_posts=posts,
    )
    assert collect_rows(result) == [(7, 1, 15, 15, 0, True)]


def test_write_exactly_at_deadline_is_not_late(run):
    facts = [
        make_fact(1, revenue="1", create_time=DEADLINE),
        make_fact(2, revenue="4", create_time=DEADLINE + 1),
    ]
    result = run(
        audits.late_corrections,
        slot_facts=[*facts, make_fact(3, pid="s2", create_time=DEADLINE + 1)],
    )
    assert collect_rows(result) == [(march_date(30), "alpha", 2, 1, 1, 1, 5.5)]


def test_duplicate_inflation_deduplicates_across_publishers(run):
    result = run(
        audits.duplicate_inflation,
        slot_facts=[make_fact(1), make_fact(2, name="bravo", revenue="2")],
    )
    assert [row[1:] for row in collect_rows(result)] == [
        ("alpha", 1, 0, 1.5, 0, 1.5),
        ("bravo", 1, 1, 2, 2, 0),
    ]


def test_quality_profile_assigns_each_value_to_one_category(run):
    facts = [
        make_fact(fact_id, "20250230", clicks=text)
        for fact_id, text in enumerate([None, "", " ", "1,024", "-0", " 1e3"])
    ]
    result = run(audits.fact_quality_profile, slot_facts=facts).filter(
        "metric = 'clicks'"
    )
    assert collect_rows(result) == [
        ("20250230", "clicks", False, 1, 1, 2, 2, 1, 0, 1000)
    ]


def test_plausibility_checks_allow_boundary_values(run):
    facts = [
        make_fact(
            1,
            "20250331",
            create_time=DEADLINE,
            clicks="10",
            rate="100%",
            requests="junk",
        ),
        make_fact(2, "20250401", create_time=DEADLINE, clicks="10.1", rate="100.01%"),
    ]
    expected = [(2, "clicks_over_impressions"), (2, "future_day"), (2, "rate_over_100")]
    assert (
        collect_rows(run(audits.implausible_facts, slot_facts=facts), "id", "finding")
        == expected
    )


def test_earlier_rule_takes_precedence_regardless_of_match_position(run):
    facts = [
        make_fact(1, name="bravo bravo alpha"),
        make_fact(2, pid="s2", name="Bravo"),
    ]
    result = run(audits.publisher_rule_audit, slot_facts=facts)
    expected = [
        (1, "alpha", 1, 1, 1, 1.5, 0, None),
        (2, "bravo", 1, 0, 0, 0, 1.5, "alpha"),
        (3, "星河", *[0] * 5, None),
    ]
    assert collect_rows(result) == expected


def test_change_feed_compares_values_as_strings(run):
    existing_fact = make_fact(
        1, requests="200", impressions="20", clicks="2", revenue="2.50"
    )
    duplicate_responses = [response(1, 0, body(item(), item("s2")))] * 2
    result = run(
        audits.ingest_change_feed,
        slot_facts=[existing_fact],
        responses=duplicate_responses,
    )
    expected = [
        ("s1", "update", "revenue", 1, 2.5, 2.5),
        ("s2", "insert", "", 1, None, 2.5),
    ]
    assert [row[1:] for row in collect_rows(result)] == expected


def test_silent_failure_flag_excludes_runs_with_transport_errors(run):
    responses = [
        response(1, 0, body(item(), item("s2"))),
        response(2, 0, body(item(None))),
        response(3, 0, None, ""),
    ]
    expected = [
        (1, 1, 1, 2, 0, 1, False),
        (2, 1, 1, 0, 1, 0, True),
        (3, 1, 0, 0, 0, 0, False),
    ]
    assert collect_rows(run(audits.ingest_run_audit, responses=responses)) == expected


def test_outbox_message_covers_current_slots_from_report_start_date(run):
    forms = {
        "update_ad_slots": "s1\ns1",
        "update_email_recipients": " team@example.org \nnobody",
    }
    posts = [(post_id, 1, STARTED, *form) for post_id, form in enumerate(forms.items())]
    facts = [
        make_fact(1, "20250228"),
        make_fact(2, "20250301"),
        make_fact(3, pid="dropped"),
    ]
    result = run(
        reports.report_outbox,
        slot_facts=facts,
        slots=[(1, 0, "dropped")],
        setting_posts=posts,
    )
    assert collect_rows(result) == [
        (1, march_date(1), march_date(1), 1, 1.5, "team@example.org")
    ]
