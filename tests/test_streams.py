"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import date

import pytest

from slotmetrics.plans import ingest, sql, streams
from slotmetrics.sources.inputs import stream_table
from slotmetrics.streaming import health
from tests.builders import RULES, STARTED, body, make_fact, item, response
from tests.comparing import collect_rows

# Maps each job to its input stream and the table and version at which its second micro-batch is interrupted.
STREAM_FAILURE_POINTS = {
    "stream_ingest_upsert": ("responses", "facts", 2),
    "stream_restated_summary": ("responses", "summary", 2),
    "stream_appended_summary": ("slot_facts", "running_summary", 2),
    "stream_response_health": ("responses", "response_health", 2),
    "stream_login_state": ("responses", "login_state", 2),
    "stream_recent_runs": ("run_log", "run_boards", 2),
    "stream_fetch_sessions": ("run_log", "run_sessions", 2),
    "stream_current_settings": ("setting_posts", "settings", 2),
}


def test_late_response_is_loaded_without_overwriting_newer_run(spark, data, warehouse):
    newer_response = response(2, 0, body(item("s1", effectClk="new"), item(None)))
    data(
        slot_facts=[make_fact(1), make_fact(2, "20250101")], responses=[newer_response]
    )
    data_dir = data(
        responses=[
            response(
                1, 0, body(item("s1", effectClk="old"), item("s2", effectClk="late"))
            ),
            newer_response,
        ]
    )
    facts_df = streams.stream_ingest_upsert(
        spark, data_dir, files_per_batch=1, warehouse=warehouse.location
    )
    assert collect_rows(facts_df.filter("ds = '20250330'"), "pid", "clicks") == [
        ("s1", "new"),
        ("s2", "late"),
    ]
    assert collect_rows(warehouse.quarantine.read(), "reason") == [("missing_key",)]
    assert warehouse.facts.version().number == 2
    assert warehouse.facts.changed_since(1) == ["2025-03-30"]


def test_summary_restates_only_changed_days_and_drops_empty_groups(
    spark, data, warehouse
):
    data_dir = data(
        slot_facts=[make_fact(1), make_fact(2, "20250101")], publisher_rules=RULES
    )
    streams.stream_restated_summary(spark, data_dir, warehouse=warehouse.location)
    data(responses=[response(1, 0, body(item(adzoneName="bravo")))])
    summary_df = streams.stream_restated_summary(
        spark, data_dir, warehouse=warehouse.location
    )
    assert collect_rows(summary_df, "day", "publisher") == [
        (date(2025, 1, 1), "alpha"),
        (date(2025, 3, 30), "bravo"),
    ]
    assert warehouse.summary.changed_since(1) == ["2025-03-30"]


@pytest.mark.parametrize("rule_count", [501, 5000])
def test_running_subtotals_support_large_rule_sets(
    spark, data, warehouse, stop_at, rule_count
):
    last_publisher = f"<{rule_count - 1}>"
    first_batch = [
        make_fact(1, name=last_publisher, clicks="10.6", rate="10%"),
        make_fact(2, "20250101", name=f"{last_publisher}<7>"),
    ]
    data(
        slot_facts=first_batch,
        publisher_rules=[(priority, f"<{priority}>") for priority in range(rule_count)],
    )
    data_dir = data(
        slot_facts=[
            make_fact(3, name=last_publisher, clicks="10.6", rate="20.05%"),
            make_fact(4, name="<>", rate="junk"),
        ]
    )
    with stop_at("running_summary", 2, after=True):
        streams.stream_appended_summary(
            spark, data_dir, files_per_batch=1, warehouse=warehouse.location
        )
    summary_df = streams.stream_appended_summary(
        spark, data_dir, warehouse=warehouse.location
    )
    expected = [
        (last_publisher, 2, 21, "15.02%"),
        ("<7>", 1, 1, "50.00%"),
        ("other", 1, 1, "nan%"),
    ]
    assert (
        collect_rows(summary_df, "publisher", "fact_count", "clicks", "rate")
        == expected
    )


def test_second_refresh_loads_only_new_responses(spark, data, warehouse):
    data_dir = data(
        responses=[response(1, 0, body(item(ds="20250329")))], publisher_rules=RULES
    )
    streams.stream_report_refresh(spark, data_dir, warehouse=warehouse.location)
    initial_version = warehouse.facts.version().number
    data(responses=[response(2, 0, body(item(effectClk="7")))])
    summary_df = streams.stream_report_refresh(
        spark, data_dir, warehouse=warehouse.location
    )
    assert collect_rows(summary_df, "ds", "clicks") == [
        ("2025/03/29", "2"),
        ("2025/03/30", "7"),
    ]
    assert warehouse.facts.changed_since(initial_version) == ["2025-03-30"]


def test_stream_and_batch_loads_can_share_a_warehouse(spark, data, warehouse):
    data_dir = data(
        slot_facts=[make_fact(1)],
        responses=[response(1, 0, body(item("s2"), item(None)))],
    )
    batch_rows = collect_rows(
        ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse.location).drop(
            "id", "create_time"
        )
    )
    assert (
        collect_rows(
            streams.stream_ingest_upsert(spark, data_dir, warehouse=warehouse.location)
        )
        == batch_rows
    )
    assert warehouse.quarantine.read().count() == 1


def test_running_query_writes_only_changed_accounts(spark, data, warehouse):
    data_dir = data(
        responses=[
            response(1, 0, body(), account_id=1),
            response(2, 0, body(), account_id=32),
        ]
    )
    query = health.start_login_status_stream(
        stream_table(spark, data_dir, "responses"),
        warehouse,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        data(
            responses=[response(3, 0, body(error_code="user_not_login"), account_id=32)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(
        warehouse.login_state.read(), "account_id", "needs_login", "batch_id"
    ) == [(1, False, 0), (32, True, 1)]


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, data, warehouse):
    warehouse.run_boards.overwrite(warehouse.run_boards.read(), batch_id=7)
    with pytest.raises(Exception, match="ahead of its stream's checkpoint"):
        streams.stream_recent_runs(
            spark, data(run_log=[(1, 1, STARTED, "ok")]), warehouse=warehouse.location
        )


def test_rejected_posts_are_quarantined_exactly_once(spark, data, warehouse, stop_at):
    forms = [
        ("update_query_days", "31"),
        ("update_query_days", "3"),
        ("update_ad_slots", None),
        ("update_email_recipients", "x"),
    ]
    data_dir = data(
        setting_posts=[
            (post_id, 1, STARTED, *form) for post_id, form in enumerate(forms)
        ]
    )
    with stop_at("refused_posts", after=True):
        streams.stream_current_settings(spark, data_dir, warehouse=warehouse.location)
    settings_df = streams.stream_current_settings(
        spark, data_dir, warehouse=warehouse.location
    )
    assert collect_rows(settings_df) == [(1, None, 3, "reports@example.com")]
    rejected_posts = collect_rows(warehouse.refused_posts.read(), "post_id", "reason")
    assert rejected_posts == [
        (0, "invalid_look_back"),
        (2, "missing_field"),
        (3, "no_valid_address"),
    ]
