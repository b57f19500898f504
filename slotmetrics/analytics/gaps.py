"""Detect days on which listed slots have no facts and that can still be backfilled from the upstream source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from slotmetrics.defaults import MAX_DAYS_BACK
from slotmetrics.operators.facts import filter_dated_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.schemas import RESPONSE_KEY


def missing_days(slots: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Return one row per account, slot and missing day.

    ``is_gap`` is true for days within the slot's history, and false for days before its first or after its last fact.
    """
    within_history = col("request_day").between(col("first_day"), col("last_day"))
    is_gap = coalesce(within_history, lit(False)).alias("is_gap")
    return _find_missing_days(slots, facts, as_of).select(
        "account_id", "pid", "request_day", "days_back", is_gap
    )


def gap_requests(slots: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Build backfill requests for the missing days, with distinct positions in list order, then oldest day first."""
    slot_pos = ((col("slot_pos") + 1) * MAX_DAYS_BACK - col("days_back")).alias(
        "slot_pos"
    )
    return _find_missing_days(slots, facts, as_of).select(
        "account_id", slot_pos, "pid", "request_day"
    )


def unfilled_requests(requests: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Count the requests per requested day, and those whose slot still has no fact for that day."""
    still_missing = count_if(
        _is_day_missing(datediff(lit(as_of), "request_day"))
    ).alias("still_missing")
    request_coverage = _with_coverage(
        requests.select(*RESPONSE_KEY, "pid", "request_day"), facts, as_of
    )
    return request_coverage.groupBy("request_day").agg(
        count("*").alias("request_count"), still_missing
    )


def _find_missing_days(slots: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    listed_slots = (
        slots.filter(col("pid") != "")
        .groupBy("account_id", "pid")
        .agg(F.min("slot_pos").alias("slot_pos"))
    )
    return (
        _with_coverage(listed_slots, facts, as_of)
        .withColumn("days_back", explode(sequence(lit(1), lit(MAX_DAYS_BACK))))
        .filter(_is_day_missing(col("days_back")))
        .withColumn("request_day", date_sub(lit(as_of), "days_back"))
    )


def _with_coverage(df: DataFrame, facts: DataFrame, as_of: date) -> DataFrame:
    """Add each slot's first and last day, and a bitmask of the days in the lookback window that have facts."""
    days_back = datediff(lit(as_of), "day")
    coverage = (
        filter_dated_facts(facts)
        .groupBy("pid")
        .agg(
            bit_or(
                when(days_back.between(1, MAX_DAYS_BACK), _day_bit(days_back))
            ).alias("filled"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return join_lookup(df, coverage, ["pid"], "left")


def _is_day_missing(days_back: Column) -> Column:
    return coalesce("filled", lit(0)).bitwiseAND(_day_bit(days_back)) == 0


def _day_bit(days_back: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), days_back)
