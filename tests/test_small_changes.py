"""Tests that a small update touches one fact bucket and subtotal refreshes read no facts. All responses are synthetic."""

import random

import pytest

from slotmetrics.operators.report import publisher_summary
from slotmetrics.plans import ingest, streams
from slotmetrics.sources.inputs import read_rules, stream_table
from slotmetrics.streaming.facts import start_response_ingest_stream
from slotmetrics.warehouse.upkeep import refresh_daily_summary
from tests.builders import RULES, body, make_fact, item, response
from tests.comparing import collect_rows

DAYS = ["20250101", "20250329", "20250330"]
FACTS = [
    make_fact(100 * day + slot, ds, f"s{slot}")
    for day, ds in enumerate(DAYS)
    for slot in range(40)
]


def assert_summary_matches_facts(warehouse, rules):
    expected_df = publisher_summary(
        warehouse.facts.read().filter("day is not null"), rules, "fact_count"
    )
    assert collect_rows(warehouse.summary.read(), *expected_df.columns) == collect_rows(
        expected_df
    )


def test_single_row_batch_reads_and_rewrites_one_bucket(spark, data, warehouse, opened):
    streams.stream_ingest_upsert(
        spark, data(slot_facts=FACTS), buckets=4, warehouse=warehouse.location
    )
    dirs_before = warehouse.facts.version().folders
    assert len(dirs_before) == 12

    data_dir = data(responses=[response(1, 0, body(item("s7", effectClk="999")))])
    opened.clear()
    start_response_ingest_stream(
        stream_table(spark, data_dir, "responses"), warehouse
    ).awaitTermination()
    [changed_partition] = [
        partition
        for partition, dirs in warehouse.facts.version().folders.items()
        if dirs != dirs_before[partition]
    ]
    assert opened["facts"] == {f"day={changed_partition}"}
    expected = [(row[0], "999" if row[0] == 207 else "1") for row in FACTS]
    assert collect_rows(warehouse.facts.read(), "id", "clicks") == expected


def test_summary_refresh_retracts_superseded_rows_without_reading_facts(
    spark, data, warehouse, opened
):
    facts = [
        make_fact(1, clicks="10.6"),
        make_fact(2, pid="s2", clicks="10.6"),
        make_fact(3, pid="s3", name="bravo"),
    ]
    data_dir = data(slot_facts=[*facts, make_fact(4, DAYS[1])], publisher_rules=RULES)
    streams.stream_restated_summary(spark, data_dir, warehouse=warehouse.location)
    data(
        responses=[
            response(
                1,
                0,
                body(
                    item("s2", effectClk="0.4", activeRatioDf="0.2"),
                    item("s3", effectClk="x"),
                ),
            )
        ]
    )
    ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse.location)
    assert collect_rows(
        warehouse.fact_changes.read().filter("is_retracted"), "pid", "clicks"
    ) == [("s2", "10.6"), ("s3", "1")]

    opened.clear()
    refresh_daily_summary(warehouse, read_rules(spark, data_dir))
    assert (opened["facts"], opened["summary"]) == (set(), {"day=2025-03-30"})
    actual = collect_rows(
        warehouse.summary.read(), "publisher", "fact_count", "clicks", "rate"
    )
    assert actual == [("alpha", 1, 1, "50.00%"), ("alpha", 3, 11, "40.00%")]
