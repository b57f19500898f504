"""Per-slot history and trend analytics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from slotmetrics.functions.arrays import evaluate_once, middle_pair
from slotmetrics.functions.numbers import safe_divide
from slotmetrics.functions.totals import TOTAL, total
from slotmetrics.functions.windows import calendar_day_window, slot_window
from slotmetrics.operators.components import connected_components
from slotmetrics.operators.facts import (
    current_facts,
    current_typed_facts,
    filter_trailing_days,
)
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import running_total
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.sources.storage import materialize


def name_history(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Build an SCD Type 2 history of slot names. ``valid_to`` is exclusive, and null for the current version."""
    name = struct("slot_name")
    name_changed = ~name.eqNullSafe(lag(name).over(slot_window()))
    versions = (
        current_facts(facts, "slot_name")
        .withColumn("renamed", name_changed)
        .withColumn("version_no", count_if("renamed").over(slot_window()).cast("int"))
        .groupBy("pid", "version_no", "slot_name")
        .agg(F.min("day").alias("valid_from"), count("*").alias("fact_count"))
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("pid").orderBy("version_no"))
        .alias("valid_to")
    )
    return rules.assign(versions).select(
        "pid",
        "version_no",
        "slot_name",
        "publisher",
        "valid_from",
        valid_to,
        "fact_count",
    )


def activity_spans(facts: DataFrame) -> DataFrame:
    """Return each slot's spans of consecutive reported days, with the number of missing days before each span."""
    gap_days = datediff("day", lag("day").over(slot_window())) - 1
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the span.
    span_id = unix_date("day") - row_number().over(slot_window())
    return (
        current_typed_facts(facts, "revenue")
        .withColumns({"gap_days": gap_days, "span": span_id})
        .groupBy("pid", "span")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            min_by("gap_days", "day").alias("gap_days"),
            total(col("revenue")).alias("revenue"),
        )
        .drop("span")
    )


def rolling_week(facts: DataFrame) -> DataFrame:
    """Compute each slot's rolling revenue over seven calendar days and the week-over-week change in daily revenue."""
    week_revenue = F.sum(coalesce("revenue", lit(0))).over(calendar_day_window(-6, 0))
    week_days = count("revenue").over(calendar_day_window(-6, 0)).cast("int")
    revenue_week_ago = F.max("revenue").over(calendar_day_window(-7, -7))
    return (
        current_typed_facts(facts, "revenue")
        .withColumns(
            {
                "week_revenue": week_revenue,
                "week_days": week_days,
                "week_earlier": revenue_week_ago,
            }
        )
        .select(
            "pid",
            "day",
            "revenue",
            "week_revenue",
            "week_days",
            safe_divide(col("week_revenue"), col("week_days")).alias("week_mean"),
            (col("revenue") - col("week_earlier")).cast(TOTAL).alias("weekly_change"),
        )
    )


def revenue_alerts(
    facts: DataFrame, history_days: int = 14, min_history_days: int = 7
) -> DataFrame:
    """Flag days on which a slot's revenue is below half, or above twice, its trailing median."""
    median_low, median_high = middle_pair(col("history"))
    # Compare against twice the median to avoid division and keep the thresholds exact.
    twice_median = median_low + median_high
    alert = when(col("revenue") * 4 < twice_median, "drop").when(
        col("revenue") > twice_median, "spike"
    )
    return (
        current_typed_facts(facts, "revenue")
        .withColumn(
            "history",
            collect_list("revenue").over(calendar_day_window(-history_days, -1)),
        )
        .withColumn("history", evaluate_once(sort_array("history")))
        .select(
            "pid",
            "day",
            alert.alias("alert"),
            "revenue",
            (twice_median.cast("double") / 2).alias("baseline"),
            size("history").alias("history_days"),
        )
        .filter(
            (col("history_days") >= min_history_days)
            & (col("baseline") > 0)
            & col("alert").isNotNull()
        )
    )


def concentration(facts: DataFrame, as_of: date) -> DataFrame:
    """Rank all slots by trailing revenue, with the running total and its share of the grand total."""
    current = current_typed_facts(filter_trailing_days(facts, as_of), "revenue")
    slot_revenue = current.groupBy("pid").agg(total(col("revenue")).alias("revenue"))
    return running_total(slot_revenue, [desc("revenue"), "pid"], "revenue").select(
        "pid",
        "place",
        "revenue",
        col("running_total").alias("running_revenue"),
        safe_divide(col("running_total"), col("grand_total")).alias("running_share"),
    )


def lineages(facts: DataFrame) -> DataFrame:
    """Group pids that ever shared a slot name into connected components, each labelled with its lowest pid."""
    pid_names = materialize(facts.select("pid", "slot_name").distinct())
    # Linking each pid to the lowest pid with the same name gives the same components as generating all pairs.
    shared_names = (
        pid_names.filter(col("slot_name") != "")
        .groupBy("slot_name")
        .agg(F.min("pid").alias("lowest_pid"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_lookup(pid_names, shared_names, ["slot_name"]).select(
        "pid", "lowest_pid"
    )
    components = connected_components(edges).toDF("pid", "lineage_pid")
    component_sizes = components.groupBy("lineage_pid").agg(
        (count("*") + 1).alias("lineage_size")
    )

    labelled = pid_names.select("pid").distinct().join(components, "pid", "left")
    labelled = labelled.withColumn("lineage_pid", coalesce("lineage_pid", "pid"))
    with_sizes = join_lookup(labelled, component_sizes, ["lineage_pid"], "left").fillna(
        {"lineage_size": 1}
    )
    return with_sizes.select("pid", "lineage_pid", "lineage_size")
