"""Tests for multiple jobs sharing a warehouse. All responses, including the invalid ones, are synthetic."""

from datetime import date, datetime

import pytest
from slotmetrics.plans import ingest, routines
from tests.builders import body, make_fact, item
from tests.comparing import collect_rows

YESTERDAY = date(2025, 4, 13)
DUPLICATE_FACTS = [make_fact(1, clicks="10"), make_fact(2, clicks="11")]


def make_timed_response(run_id, hour, minute, *items):
    started = datetime(2025, 4, 14, hour, minute)
    return (run_id, 0, 1, started, started, YESTERDAY, "s1", body(*items), None)


def test_cycle_fact_is_restored_when_last_landed_item_started_before_cycle(
    spark, data, warehouse
):
    data_dir = data(
        slots=[(1, 0, "s1")],
        responses=[make_timed_response(1, 18, 0, item(effectClk="1"))],
    )
    assert collect_rows(
        routines.fact_provenance(spark, data_dir, warehouse=warehouse.location),
        "source",
    ) == [("landed",)]
    data(responses=[make_timed_response(2, 9, 0, item(effectClk="2"))])
    ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse.location)
    assert collect_rows(warehouse.facts.read(), "source", "clicks") == [("cycle", "1")]


def test_quarantine_replay_respects_write_order_and_is_idempotent(
    spark, data, warehouse
):
    invalid_items = [
        item(None, None, estIncome="7"),
        item("s2", activeRatioDf="junk"),
        item("s3", "someday"),
    ]
    data_dir = data(
        responses=[
            make_timed_response(1, 9, 0, *invalid_items),
            make_timed_response(2, 10, 0, item("s2", estIncome="9")),
        ]
    )
    for _ in range(2):
        outcomes_df = routines.replay_quarantine(
            spark, data_dir, warehouse=warehouse.location
        )
        assert [row[3:] for row in collect_rows(outcomes_df)] == [
            ("missing_key", "20250413", "s1", "50.00%", "stored", "7"),
            ("bad_ratio", "20250330", "s2", None, "superseded", "9"),
            ("after_bad_ratio", "someday", "s3", "50.00%", "rejected", None),
        ]
    assert (warehouse.facts.version().number, warehouse.facts.changed_since(1)) == (
        2,
        ["2025-04-13"],
    )
