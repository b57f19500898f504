"""Tests that jobs do not shuffle unchanged fact rows. All facts and API responses are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from slotmetrics.cli import get_jobs
from slotmetrics.operators import sieves
from slotmetrics.operators.facts import totals_by_date
from slotmetrics.schemas import FACTS_SCHEMA
from slotmetrics.sources import tables
from slotmetrics.warehouse import loading
from tests.builders import RULES, body, make_fact, make_df, item, response
from tests.comparing import collect_rows

DAYS = ["20250101", "20250330"]
UNIQUE_FACTS = [
    make_fact(100 * day + slot, ds, f"s{slot}")
    for day, ds in enumerate(DAYS)
    for slot in range(100)
]
INPUTS = {
    "slot_facts": [*UNIQUE_FACTS, make_fact(900, pid="s3", clicks="7")],
    "responses": [
        response(
            1,
            0,
            body(item(), item(ds=DAYS[0]), item("new"), item(None)),
            day=date(2025, 4, 13),
        )
    ],
    "slots": [(1, 0, "s1")],
    "publisher_rules": RULES,
}


@pytest.fixture
def regrouped(monkeypatch):
    """Record how many fact rows each write shuffles when rebalancing by date partition."""
    row_counts, original_hint = [], DataFrame.hint

    def hint_spy(df, name, *columns):
        if name == "rebalance" and {"id", "pid"} <= set(df.columns):
            row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(DataFrame, "hint", hint_spy)
    return row_counts


@pytest.mark.parametrize("words", [1, 16, sieves.SIEVE_WORDS])
def test_duplicate_key_filter_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    keys_df = make_df(
        spark, [(key,) for key in [*range(500), *range(100), None, None]], "key bigint"
    )
    duplicate_filter = sieves.build_duplicate_key_filter(keys_df, ["key"])
    assert all(
        key >= 100
        for (key,) in collect_rows(
            duplicate_filter.rest(keys_df.select(col("key").cast("int")))
        )
    )
    assert collect_rows(
        duplicate_filter.picked(keys_df).union(duplicate_filter.rest(keys_df))
    ) == collect_rows(keys_df)


@pytest.mark.parametrize(
    ("rows_per_writer", "files_per_day"), [(1000, tables.FILES_PER_PART), (10, 1)]
)
def test_fragmented_input_is_compacted_into_few_files(
    spark, warehouse, monkeypatch, rows_per_writer, files_per_day
):
    monkeypatch.setattr(tables, "MAX_ROWS_PER_WRITER", rows_per_writer)
    loading.recreate_fact_table(
        warehouse, make_df(spark, UNIQUE_FACTS, FACTS_SCHEMA).repartition(20, "id")
    )
    stored_df = warehouse.facts.read()
    assert collect_rows(stored_df, "id") == [row[:1] for row in UNIQUE_FACTS]
    assert len(stored_df.inputFiles()) == files_per_day * len(DAYS)


def test_slot_count_does_not_shuffle_per_slot_totals(spark, capsys):
    totals_df = totals_by_date(
        make_df(
            spark,
            [make_fact(1), make_fact(2), make_fact(3, pid="s2"), make_fact(4, None)],
            FACTS_SCHEMA,
        )
    )
    totals_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "pid#" in columns and "sum#" in columns for columns in exchange_inputs
    )
    assert collect_rows(totals_df, "ds", "fact_count", "slot_count", "clicks") == [
        (None, 1, 1, 1),
        ("20250330", 3, 2, 3),
    ]
