"""Tests that per-task sort size and load shuffle volume stay bounded. All facts and API responses are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from slotmetrics.cli import get_jobs
from slotmetrics.operators import sieves
from slotmetrics.schemas import FACTS_SCHEMA
from slotmetrics.sources import tables
from slotmetrics.warehouse import loading
from tests.builders import RULES, body, make_fact, make_df, item, response
from tests.comparing import collect_rows

DAYS = ["20250329", "20250330"]
STORED_FACTS = [
    make_fact(100 * day + slot, ds, f"s{slot}")
    for day, ds in enumerate(DAYS)
    for slot in range(100)
]
LOAD_JOBS = [
    "daily_ingest_upsert",
    "stream_ingest_upsert",
    "stream_report_refresh",
    "manual_refresh",
]


def rows_per_writer(table):
    """Count the rows written by each task, using the task number at the start of each part file name."""
    task_ids_df = table.read().select(
        regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1)
    )
    return Counter(task_id for (task_id,) in task_ids_df.collect()).values()


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_load_distributes_large_input_split_across_write_tasks(
    spark, data, warehouse, monkeypatch, name
):
    monkeypatch.setattr(tables, "MAX_ROWS_PER_WRITER", 150)
    responses = [response(1, 0, body(item(), item("new")))]
    get_jobs()[name](
        spark,
        data(slot_facts=STORED_FACTS, responses=responses, publisher_rules=RULES),
        warehouse=warehouse.location,
    )
    expected_clicks = {row[1:3]: "1" for row in STORED_FACTS} | {
        (DAYS[1], "s1"): "2",
        (DAYS[1], "new"): "2",
    }
    assert collect_rows(warehouse.facts.read(), "ds", "pid", "clicks") == sorted(
        (*key, value) for key, value in expected_clicks.items()
    )
    assert max(rows_per_writer(warehouse.facts)) <= 150


def test_skewed_input_splits_respect_write_task_row_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_ROWS_PER_WRITER", 100)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 5)
    dense_df = make_df(spark, STORED_FACTS[:184], FACTS_SCHEMA).repartition(4)
    sparse_df = make_df(spark, STORED_FACTS[184:], FACTS_SCHEMA).repartition(16)
    loading.recreate_fact_table(warehouse, dense_df.union(sparse_df))
    assert collect_rows(warehouse.facts.read(), "id") == [
        row[:1] for row in STORED_FACTS
    ]
    rows_per_task = rows_per_writer(warehouse.facts)
    assert max(rows_per_task) <= 100 and len(DAYS) < len(rows_per_task) <= 10


def test_heavily_loaded_key_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 64)
    inserted_df = spark.range(16 * 64)
    absent_df = spark.range(10_000, 20_000)
    key_filter = sieves.build_key_filter(inserted_df, ["id"])
    assert key_filter.rest(inserted_df).count() == 0
    assert key_filter.picked(absent_df).count() < 100
