"""Test loading responses into the fact table, including failure recovery and idempotency."""

from datetime import date, datetime

import pytest

from slotmetrics.plans import ingest, streams
from slotmetrics.sources.inputs import read_facts
from slotmetrics.warehouse.loading import create_fact_table_if_missing
from tests.builders import RULES, body, make_fact, item, response
from tests.comparing import collect_rows

LOAD_TIMESTAMP = 1744632900

FACTS = [
    make_fact(1, pid="s1", clicks="9", create_time=100),
    make_fact(2, pid="s2", clicks="20"),
    make_fact(3, ds="20250329", clicks="5"),
    make_fact(4, ds="someday", clicks="6"),
    make_fact(7, pid="s1", clicks="10", create_time=50),
]
RESPONSE_ROWS = [
    response(
        1, 0, body(item("s1", effectClk="11"), item("s3", effectClk="30"), item(None))
    ),
    response(1, 1, "<html>"),
    response(
        2,
        0,
        body(item("s3", effectClk="31"), item("s1", effectClk=None)),
        landed_at=datetime(2025, 4, 1),
    ),
    response(2, 1, body(item("s9")), "timeout"),
]
EXPECTED_UPSERTED = [
    (1, "20250330", "s1", None, 100),
    (2, "20250330", "s2", "20", 100),
    (3, "20250329", "s1", "5", 100),
    (4, "someday", "s1", "6", 100),
    (9, "20250330", "s3", "31", LOAD_TIMESTAMP),
]
EXPECTED_QUARANTINED = [
    (1, 0, 2, "missing_key"),
    (1, 1, None, "malformed"),
    (2, 1, None, "transport_error"),
]


@pytest.fixture
def folder(data):
    return data(slot_facts=FACTS, responses=RESPONSE_ROWS * 2, publisher_rules=RULES)


def assert_loaded_once(warehouse):
    assert (
        collect_rows(warehouse.facts.read(), "id", "ds", "pid", "clicks", "create_time")
        == EXPECTED_UPSERTED
    )
    assert (
        collect_rows(
            warehouse.quarantine.read(), "run_id", "slot_pos", "item_pos", "reason"
        )
        == EXPECTED_QUARANTINED
    )
    assert collect_rows(warehouse.runs.read(), "run_id", "status") == [
        (1, "ok"),
        (2, "failed: timeout"),
    ]


def test_upsert_keeps_original_ids_applies_latest_values_and_is_idempotent(
    spark, folder, warehouse
):
    for _ in range(2):
        ingest.daily_ingest_upsert(spark, folder, warehouse=warehouse.location)
        assert_loaded_once(warehouse)
    assert (warehouse.facts.version().number, warehouse.facts.unused_folders()) == (
        1,
        [],
    )
    assert {"<html>", "timeout"} < {
        content for (content,) in collect_rows(warehouse.quarantine.read(), "content")
    }


@pytest.mark.parametrize(
    "steps", [[("quarantine", 1), ("ledger", 1)], [("runs", 1), ("facts", 1)]]
)
def test_upsert_recovers_from_failure_before_each_step(
    spark, folder, warehouse, stop_at, steps
):
    for step in steps:
        with stop_at(*step):
            ingest.daily_ingest_upsert(spark, folder, warehouse=warehouse.location)
        assert not warehouse.facts.exists() and not warehouse.ledger.exists()
    ingest.daily_ingest_upsert(spark, folder, warehouse=warehouse.location)
    assert_loaded_once(warehouse)


def test_incremental_load_continues_id_sequence_and_ignores_stale_updates(
    spark, data, folder, warehouse
):
    ingest.daily_ingest_upsert(spark, folder, warehouse=warehouse.location)
    data(responses=[response(0, 0, body(item("s3", effectClk="stale"), item("s4")))])
    facts_df = ingest.daily_ingest_upsert(spark, folder, warehouse=warehouse.location)
    *existing_rows, inserted_row = collect_rows(
        facts_df, "id", "ds", "pid", "clicks", "create_time"
    )
    assert existing_rows == EXPECTED_UPSERTED
    assert inserted_row[2] == "s4"
    assert warehouse.facts.changed_since(1) == ["2025-03-30"]


def test_append_inserts_each_item_once_without_rewriting_existing_data(
    spark, folder, warehouse
):
    for _ in range(2):
        facts_df = ingest.daily_ingest_append(
            spark, folder, warehouse=warehouse.location
        )
        assert collect_rows(facts_df)[:5] == FACTS
        appended_rows = collect_rows(facts_df, "id", "pid", "clicks")[5:]
        assert appended_rows == [
            (8, "s1", "11"),
            (9, "s3", "30"),
            (10, "s3", "31"),
            (11, "s1", None),
        ]
    assert warehouse.facts.unused_folders() == []


@pytest.mark.parametrize(
    "job",
    [ingest.backfill_day, ingest.backfill_missing_days, streams.stream_ingest_upsert],
)
def test_initial_load_writes_each_fact_once(spark, data, warehouse, job):
    data_dir = data(
        slot_facts=FACTS,
        slots=[(1, 0, "s3")],
        responses=[response(1, 0, body(item("s3")), pid="s3")],
    )
    job(spark, data_dir, warehouse=warehouse.location)
    assert collect_rows(warehouse.facts.read(["2025-03-30"]), "pid", "clicks") == [
        ("s1", "10"),
        ("s2", "20"),
        ("s3", "2"),
    ]
    assert (warehouse.facts.version().number, warehouse.facts.unused_folders()) == (
        1,
        [],
    )


def test_backfill_reassigns_renamed_slot_to_new_publisher(spark, data, warehouse):
    other_day_response = response(
        2, 0, body(item(ds="20250329")), day=date(2025, 3, 29)
    )
    responses = [response(1, 0, body(item(adzoneName="bravo"))), other_day_response]
    data_dir = data(
        slot_facts=[make_fact(1), make_fact(2, ds="20250329")],
        responses=responses,
        publisher_rules=RULES,
    )
    create_fact_table_if_missing(warehouse, read_facts(spark, data_dir))
    restated_df = ingest.backfill_day(spark, data_dir, warehouse=warehouse.location)
    assert [row[1:] for row in collect_rows(restated_df)] == [
        ("alpha", 1, 1.5, 0, 0, "nan%", 0, 0, 0),
        ("bravo", 0, 0, 1, 200, "50.00%", 20, 2, 2.5),
    ]
    stored_rows = collect_rows(warehouse.facts.read())
    ingest.backfill_day(spark, data_dir, warehouse=warehouse.location)
    assert collect_rows(warehouse.facts.read()) == stored_rows
    assert warehouse.facts.changed_since(1) == ["2025-03-30"]


def test_backfill_returns_null_for_overflowing_total(spark, data):
    data_dir = data(responses=[response(1, 0, body(item(qingqiupv="1e20")))])
    assert collect_rows(ingest.backfill_day(spark, data_dir), "requests", "clicks") == [
        (None, 2)
    ]


@pytest.mark.parametrize("job", [ingest.backfill_day, ingest.daily_fetch])
def test_rejects_out_of_range_lookback(spark, folder, job):
    with pytest.raises(ValueError, match="look-back"):
        job(spark, folder, days_back=31)
