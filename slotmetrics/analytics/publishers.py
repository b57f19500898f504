"""Totals, trends and rankings by publisher, site and account."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    min_by,
    mode,
    nullif,
    regexp_extract,
    sequence,
    size,
    stack,
    struct,
    try_sum,
    when,
)

from slotmetrics import defaults
from slotmetrics.functions.dates import format_month, week_start
from slotmetrics.functions.numbers import safe_divide
from slotmetrics.functions.totals import (
    metric_totals,
    report_totals,
    total,
    sum_subtotals,
)
from slotmetrics.operators.facts import (
    filter_day_range,
    current_typed_facts,
    report_start_date,
    filter_trailing_days,
)
from slotmetrics.operators.joins import salted_join
from slotmetrics.operators.ordering import top_n_per_group
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.report import SUBTOTAL_KEY
from slotmetrics.schemas import COUNT_METRICS, METRICS, SUMMED_METRICS

_STANDARD_PID_PATTERN = r"\Amm_([0-9]+)_([0-9]+)_[0-9]+\z"


def current_by_publisher(
    facts: DataFrame, rules: PublisherRules, *metrics: str
) -> DataFrame:
    """Return the current facts with their slot name, publisher and the given metrics cast to numeric types."""
    return rules.assign(current_typed_facts(facts, "slot_name", *metrics))


def account_summaries(
    facts: DataFrame, slots: DataFrame, rules: PublisherRules, as_of: date
) -> DataFrame:
    """Compute trailing subtotals per account. A slot is counted once for every account that lists it."""
    current = current_by_publisher(filter_trailing_days(facts, as_of), rules, *METRICS)
    account_slots = slots.select("account_id", "pid").distinct()
    return (
        salted_join(account_slots, current, ["pid"])
        .groupBy("account_id", *SUBTOTAL_KEY)
        .agg(count("*").alias("slot_count"), *report_totals())
    )


def monthly_rollup(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Compute settlement totals per month and publisher, per month, per publisher and overall."""
    # Pre-aggregate by slot and month so that the cube expands about 30x fewer rows.
    slot_months = (
        current_by_publisher(facts, rules, *SUMMED_METRICS)
        .groupBy(format_month(col("day")).alias("report_month"), "publisher", "pid")
        .agg(count("*").alias("fact_count"), *_untruncated_totals())
    )
    grain = lit(["both", "month", "publisher", "all"])[grouping_id().cast("int")]
    counts = [
        count_distinct("pid").alias("slot_count"),
        F.sum("fact_count").alias("fact_count"),
    ]
    return (
        slot_months.cube("report_month", "publisher")
        .agg(grain.alias("grain"), *counts, *_merge_subtotals())
        .fillna("ALL", ["report_month", "publisher"])
        .select(
            "grain",
            "report_month",
            "publisher",
            "slot_count",
            "fact_count",
            *SUMMED_METRICS,
        )
    )


def weekly_efficiency(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Compute fill, click and yield ratios per week and publisher, each over facts where both inputs are non-null."""

    def ratio(numerator: str, denominator: str) -> Column:
        has_both = col(numerator).isNotNull() & col(denominator).isNotNull()
        return safe_divide(
            try_sum(when(has_both, col(numerator))),
            try_sum(when(has_both, col(denominator))),
        )

    weight = when(col("rate").isNotNull() & (col("clicks") > 0), col("clicks"))
    return (
        current_by_publisher(facts, rules, *METRICS)
        .groupBy(week_start(col("day")).alias("week_start"), "publisher")
        .agg(
            ratio("impressions", "requests").alias("fill_ratio"),
            ratio("clicks", "impressions").alias("click_ratio"),
            (ratio("revenue", "impressions") * 1000).alias("revenue_per_mille"),
            safe_divide(F.sum("rate"), count("rate")).alias("plain_rate"),
            safe_divide(
                F.sum(col("rate").cast("double") * weight), try_sum(weight)
            ).alias("weighted_rate"),
        )
    )


def trailing_totals(
    facts: DataFrame,
    rules: PublisherRules,
    start_date: date,
    end_date: date,
    days: int = defaults.REPORT_DAYS,
) -> DataFrame:
    """Compute each publisher's trailing-window totals for every report date from ``start_date`` through ``end_date``.

    A slot is counted only at its latest fact in the window, i.e. the one with no later fact up to the report date.
    This turns exact distinct counts into sums, so only subtotals need to be exploded per report date.
    """
    current = current_by_publisher(
        filter_day_range(facts, report_start_date(start_date, days), end_date),
        rules,
        *SUMMED_METRICS,
    )
    subtotals = (
        current.withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("publisher", "pid").orderBy("day")),
        )
        .groupBy(*SUBTOTAL_KEY, "next_day")
        .agg(count("*").alias("slots"), *_untruncated_totals())
    )
    report_dates = sequence(
        greatest("day", lit(start_date)), least(date_add("day", days), lit(end_date))
    )
    has_later_fact = col("next_day") <= col("report_date")
    return (
        subtotals.withColumn("report_date", explode(report_dates))
        .groupBy("report_date", "publisher")
        .agg(
            size(collect_set("day")).alias("active_days"),
            F.sum(when(has_later_fact, 0).otherwise(col("slots"))).alias("slot_count"),
            *_merge_subtotals(),
        )
    )


def week_changes(
    facts: DataFrame, rules: PublisherRules, start_date: date, end_date: date
) -> DataFrame:
    """Split each publisher's week-over-week revenue change by gained, lost and retained slots, for full weeks only."""
    first_week = start_date + timedelta(-start_date.weekday() % 7)
    last_week = end_date - timedelta(6 + (end_date.weekday() + 1) % 7)
    facts_in_range = filter_day_range(
        facts, first_week - timedelta(7), last_week + timedelta(6)
    )

    # Emit each fact twice: for its own week and as the next week's baseline. Null means the slot was absent.
    week = week_start(col("day"))
    revenue = coalesce("revenue", lit(0))
    stacked = stack(
        lit(2), week, revenue, lit(None), date_add(week, 7), lit(None), revenue
    )
    slot_weeks = (
        current_by_publisher(facts_in_range, rules, "revenue")
        .select("publisher", "pid", stacked.alias("week_start", "now", "before"))
        .filter(col("week_start").between(first_week, last_week))
        .groupBy("week_start", "publisher", "pid")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current_revenue = col("now")
    previous_revenue = col("before")
    return slot_weeks.groupBy("week_start", "publisher").agg(
        total(current_revenue).alias("revenue"),
        total(previous_revenue).alias("previous_revenue"),
        total(when(previous_revenue.isNull(), current_revenue)).alias("gained_revenue"),
        total(when(current_revenue.isNull(), previous_revenue)).alias("lost_revenue"),
        total(current_revenue - previous_revenue).alias("kept_change"),
        count_if(previous_revenue.isNull()).alias("gained_slots"),
        count_if(current_revenue.isNull()).alias("lost_slots"),
    )


def best_earners(facts: DataFrame, rules: PublisherRules, n: int = 10) -> DataFrame:
    """Return the top ``n`` slots by revenue per day and publisher, with their share of the group's total revenue."""
    revenue_facts = current_by_publisher(facts, rules, "revenue").filter(
        col("revenue").isNotNull()
    )
    totals = revenue_facts.groupBy(*SUBTOTAL_KEY).agg(
        total(col("revenue")).alias("group_revenue")
    )
    top_slots = top_n_per_group(
        revenue_facts, SUBTOTAL_KEY, [desc("revenue"), "pid"], n
    ).join(totals, list(SUBTOTAL_KEY))
    revenue_share = safe_divide(col("revenue"), col("group_revenue")).alias(
        "revenue_share"
    )
    return top_slots.select(
        *SUBTOTAL_KEY, "place", "pid", "slot_name", "revenue", revenue_share
    )


def with_member_and_site(df: DataFrame, fallback: str | None = None) -> DataFrame:
    """Add ``member_no`` and ``site_no`` parsed from ``mm_<member>_<site>_<zone>`` pids; other pids get ``fallback``."""

    def extract_group(index: int) -> Column:
        return coalesce(
            nullif(regexp_extract("pid", _STANDARD_PID_PATTERN, index), lit("")),
            lit(fallback),
        )

    return df.withColumns({"member_no": extract_group(1), "site_no": extract_group(2)})


def site_totals(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Compute totals per member and site, with the distinct publisher count and the most frequent publisher."""
    return (
        with_member_and_site(
            current_by_publisher(facts, rules, *SUMMED_METRICS), "invalid"
        )
        .groupBy("member_no", "site_no")
        .agg(
            count_distinct("pid").alias("slot_count"),
            size(collect_set("publisher")).alias("publisher_count"),
            mode("publisher", deterministic=True).alias("main_publisher"),
            *metric_totals(),
        )
    )


def rule_audit(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Summarize the current facts each rule matches, split by whether it applies or an earlier rule shadows it."""
    rule_matches = (
        rules.with_matching_rules(current_typed_facts(facts, "slot_name", "revenue"))
        .groupBy("pid", "matching_rules")
        .agg(count("*").alias("facts"), total(col("revenue")).alias("revenue"))
        .select(
            "*",
            explode("matching_rules").alias("rule_pos"),
            get("matching_rules", 0).alias("winner_pos"),
        )
        .groupBy("rule_pos", "winner_pos")
        .agg(
            F.sum("facts").alias("facts"),
            count_distinct("pid").alias("slots"),
            sum_subtotals(col("revenue")).alias("revenue"),
        )
    )
    winner_keywords = rules.table.select(
        col("rule_pos").alias("winner_pos"), col("keyword").alias("winner")
    )
    is_applied = col("winner_pos") == col("rule_pos")
    is_shadowed = col("winner_pos") < col("rule_pos")

    def sum_if(condition: Column, column_name: str) -> Column:
        return sum_subtotals(when(condition, col(column_name)).otherwise(0))

    return (
        rules.table.join(
            rule_matches.join(winner_keywords, "winner_pos"), "rule_pos", "left"
        )
        .groupBy("rule_pos", "keyword")
        .agg(
            sum_if(is_applied | is_shadowed, "facts").alias("matched_facts"),
            sum_if(is_applied, "facts").alias("won_facts"),
            sum_if(is_applied, "slots").alias("won_slots"),
            sum_if(is_applied, "revenue").alias("won_revenue"),
            sum_if(is_shadowed, "revenue").alias("lost_revenue"),
            min_by(
                "winner", when(is_shadowed, struct(-col("facts"), "winner_pos"))
            ).alias("main_rival"),
        )
    )


def _untruncated_totals() -> list[Column]:
    return [total(col(name)).alias(name) for name in SUMMED_METRICS]


def _merge_subtotals() -> list[Column]:
    """Sum the untruncated subtotals, casting count metrics to integers only after summing."""
    counts = [
        sum_subtotals(col(name)).try_cast("bigint").alias(name)
        for name in COUNT_METRICS
    ]
    return [*counts, sum_subtotals(col("revenue")).alias("revenue")]
