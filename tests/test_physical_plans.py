"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from slotmetrics.operators.facts import filter_trailing_days
from slotmetrics.plans import accounts, audits, reports, trends
from slotmetrics.sources.inputs import read_facts
from slotmetrics.warehouse.loading import create_fact_table_if_missing


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_summary_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, small_data, plan_of
):
    plan = plan_of(reports.daily_publisher_summary(spark, small_data))
    assert "GreaterThanOrEqual(ds,20250301)" in plan
    assert "ReadSchema: struct<ds:string,slot_name:string," in plan
    assert "create_time" not in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_date_range_filter_prunes_partitions(spark, small_data, warehouse, plan_of):
    create_fact_table_if_missing(warehouse, read_facts(spark, small_data))
    plan = plan_of(filter_trailing_days(warehouse.facts.read(), date(2025, 3, 31)))
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-01", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_data, plan_of
):
    assert "partial_max_by" in plan_of(trends.slot_rolling_week(spark, small_data))


@pytest.mark.parametrize(
    "job", [accounts.recent_runs, trends.top_slots, audits.audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, small_data)))


def test_large_scan_does_not_shuffle_response_bodies(
    spark, medium_data, plan_of, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    plan = plan_of(audits.item_verdicts(spark, medium_data))
    [shuffled_columns] = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert "body" not in shuffled_columns


@pytest.mark.parametrize(
    "job",
    [
        audits.item_verdicts,
        audits.missing_day_requests,
        audits.missed_runs,
        audits.publisher_rule_audit,
        audits.run_lookback_audit,
        trends.revenue_concentration,
        trends.trailing_publisher_totals,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_data, plan_of, monkeypatch, job
):
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", explain_and_checkpoint)
    plans.append(plan_of(job(spark, small_data)))
    assert "Scan parquet" in "".join(plans)
    assert not re.search(
        "EvalPython|InPandas|NestedLoop|Cartesian|SinglePartition", "".join(plans)
    )
