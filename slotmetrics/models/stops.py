"""Churn risk: the probability that a slot stops reporting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from slotmetrics.functions.arrays import array_median
from slotmetrics.operators.facts import filter_day_range, current_typed_facts
from slotmetrics.operators.joins import join_lookup
from slotmetrics.sources.storage import materialize

# A slot has churned if it reports nothing in the week that is this many weeks ahead.
HORIZON_WEEKS = 2
# A week's closing level is the median of this many of its latest positive daily request counts.
RECENT_TRAFFIC_DAYS = 3
# Bucket boundaries for the ratio of a week's closing level to the lowest of the previous two weeks.
TRAFFIC_CLASS_BOUNDS = (0.25, 0.5, 0.7, 0.8, 0.9, 1.0)
MAX_INACTIVE_DAYS = 2
# Each class's churn rate is smoothed toward the overall rate with this many pseudo-examples.
PRIOR_EXAMPLES = 10

_CLASS_COLUMNS = ("traffic_class", "quiet_days")


def estimate_churn_risk(facts: DataFrame, last_known_day: date) -> DataFrame:
    """Estimate the two-week churn risk of each slot that reported in the week ending on ``last_known_day``.

    Slots are classified by their recent requests relative to the previous weeks, and by how many days they
    have been inactive. A class's risk is its smoothed churn rate in earlier weeks. Later facts are used
    only to fill the ``stopped`` label.
    """
    slot_weeks = materialize(
        _classify_slot_weeks(_weekly_slot_activity(facts, last_known_day))
    )
    train_df = slot_weeks.filter(col("week") <= -HORIZON_WEEKS)
    base_rate = train_df.agg((count_if("stopped") + 1) / (count("*") + 2)).first()[0]
    risk = (count_if("stopped") + PRIOR_EXAMPLES * base_rate) / (
        count("*") + PRIOR_EXAMPLES
    )
    class_risks = train_df.groupBy(*_CLASS_COLUMNS).agg(risk.alias("risk"))
    scored_df = join_lookup(
        slot_weeks.filter(col("week") == 0), class_risks, _CLASS_COLUMNS, "left"
    )
    return scored_df.fillna({"risk": base_rate}).select("pid", "risk", "stopped")


def _weekly_slot_activity(facts: DataFrame, last_known_day: date) -> DataFrame:
    """Aggregate request levels and trailing inactive days per slot and week.

    Week 0 ends on ``last_known_day``, and earlier weeks are negative.
    """
    day_offset = datediff("day", lit(last_known_day))
    daily_requests = when(
        col("requests") > 0,
        struct("day", col("requests").cast("double").alias("requests")),
    )
    requests_newest_first = sort_array(collect_list(daily_requests), asc=False).requests
    return (
        current_typed_facts(
            filter_day_range(
                facts, last=last_known_day + timedelta(weeks=HORIZON_WEEKS)
            ),
            "requests",
        )
        .withColumn("week", ceil(day_offset / 7))
        # Repartition by slot so that this aggregation and the later windows over weeks share one shuffle.
        .repartition("pid")
        .groupBy("pid", "week")
        .agg(
            array_median(requests_newest_first).alias("level"),
            array_median(F.slice(requests_newest_first, 1, RECENT_TRAFFIC_DAYS)).alias(
                "closing_level"
            ),
            F.min(col("week") * 7 - day_offset).alias("quiet_days"),
        )
    )


def _classify_slot_weeks(slot_weeks: DataFrame) -> DataFrame:
    """Return each slot's class at the end of each week, labelled with whether it later churned."""
    week_window = Window.partitionBy("pid").orderBy("week")
    labelled_df = slot_weeks.withColumns(
        {
            "earlier_level": coalesce(
                F.min("closing_level").over(week_window.rangeBetween(-2, -1)), "level"
            ),
            "stopped": count("*").over(
                week_window.rangeBetween(HORIZON_WEEKS, HORIZON_WEEKS)
            )
            == 0,
        }
    )
    traffic_ratio = coalesce(col("closing_level") / col("earlier_level"), lit(1.0))
    return labelled_df.select(
        "pid",
        "week",
        "stopped",
        sum(
            (traffic_ratio >= bound).cast("int") for bound in TRAFFIC_CLASS_BOUNDS
        ).alias("traffic_class"),
        least("quiet_days", lit(MAX_INACTIVE_DAYS)).alias("quiet_days"),
    )
