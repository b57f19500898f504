"""Build the daily report: slot rows grouped by day and publisher, with subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bround,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
)

from slotmetrics.functions.dates import format_date
from slotmetrics.functions.totals import report_totals, total
from slotmetrics.labels import SUBTOTAL_MARKER, Labels, label
from slotmetrics.operators.facts import cast_metrics
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import add_row_numbers
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.schemas import FACT_VALUES, REPORT_COLUMNS

SUBTOTAL_KEY = ("day", "publisher")

# Column widths for the detail and summary sheets, in characters.
MINIMUM_WIDTHS = {
    "ds": 12,
    "pid": 25,
    "slot_name": 30,
    "requests": 15,
    "rate": 25,
    "impressions": 15,
    "clicks": 15,
    "revenue": 15,
}
MAXIMUM_WIDTH = 50
WIDTH_PADDING = 2


def publisher_summary(
    facts: DataFrame, rules: PublisherRules, count_as: str | None = None
) -> DataFrame:
    """Aggregate facts into typed subtotals per day and publisher, with an optional row count named ``count_as``."""
    count_aggs = [count("*").alias(count_as)] if count_as else []
    return (
        cast_metrics(rules.assign(facts))
        .groupBy(*SUBTOTAL_KEY)
        .agg(*count_aggs, *report_totals())
    )


def subtotal_rows(
    facts: DataFrame, rules: PublisherRules, labels: Labels = None
) -> DataFrame:
    """Build one subtotal row per day and publisher, with the minimum fact id of the day and group as sort keys."""
    groups = (
        cast_metrics(rules.assign(facts))
        .groupBy(*SUBTOTAL_KEY)
        .agg(F.min("id").alias("group_order"), *report_totals())
    )
    return groups.select(
        *SUBTOTAL_KEY,
        F.min("group_order").over(Window.partitionBy("day")).alias("day_order"),
        "group_order",
        lit("subtotal").alias("row_kind"),
        format_date(col("day")).alias("ds"),
        lit(label(SUBTOTAL_MARKER, labels)).alias("pid"),
        col("publisher").alias("slot_name"),
        col("requests").cast("string"),
        "rate",
        col("impressions").cast("string"),
        col("clicks").cast("string"),
        bround("revenue", 2).cast("string").alias("revenue"),
    )


def detail_rows(facts: DataFrame) -> DataFrame:
    """Build one report row per fact. Values are passed through unchanged, including invalid ones."""
    report_cols = [
        lit("detail").alias("row_kind"),
        format_date(col("day")).alias("ds"),
        "pid",
        *FACT_VALUES,
    ]
    return facts.select("id", "day", *report_cols)


def separator_rows(subtotals: DataFrame) -> DataFrame:
    """Build one blank separator row per day."""
    blank_cols = [lit("").alias(name) for name in REPORT_COLUMNS]
    first_groups = subtotals.filter(col("group_order") == col("day_order"))
    return first_groups.select(
        "day_order", lit("separator").alias("row_kind"), *blank_cols
    )


def summary_rows(subtotals: DataFrame) -> DataFrame:
    """Return only the subtotal rows, numbered and sorted in report order."""
    return add_row_numbers(subtotals, ["day_order", "group_order"]).select(
        "pos", *REPORT_COLUMNS
    )


def build_full_report(
    facts: DataFrame, rules: PublisherRules, subtotals: DataFrame
) -> DataFrame:
    """Build the full report, with days and publishers in first-seen order and a subtotal after each group's facts.

    A blank row ends each day. The global sort is range-partitioned, so a large day or publisher is spread
    across tasks and does not cause skew. ``subtotals`` is read several times, so materialize it first.
    """
    sort_keys = subtotals.select(*SUBTOTAL_KEY, "day_order", "group_order")
    rows = (
        join_lookup(rules.assign(detail_rows(facts)), sort_keys, SUBTOTAL_KEY)
        .unionByName(subtotals, allowMissingColumns=True)
        .unionByName(separator_rows(subtotals), allowMissingColumns=True)
        .drop(*SUBTOTAL_KEY)
    )
    ordered = add_row_numbers(
        rows, ["day_order", asc_nulls_last("group_order"), asc_nulls_last("id")]
    )
    return ordered.select("pos", "row_kind", *REPORT_COLUMNS)


def select_display_columns(rows: DataFrame, labels: Labels = None) -> DataFrame:
    """Select the eight report columns in order, aliasing each to its label if it has one."""
    return rows.select(
        *(col(name).alias(label(name, labels)) for name in REPORT_COLUMNS)
    )


def column_widths(
    facts: DataFrame, rules: PublisherRules, labels: Labels = None
) -> DataFrame:
    """Compute the maximum cell or header length and the resulting width for each sheet and column.

    Widths do not depend on row order, so they are computed without building the sorted report.
    """
    lengths = [length(name).alias(name) for name in REPORT_COLUMNS]
    cells = detail_rows(facts).select(lit("detail").alias("sheet"), *lengths)
    both_sheets = explode(lit(["detail", "summary"])).alias("sheet")
    cells = cells.unionByName(
        subtotal_rows(facts, rules, labels).select(both_sheets, *lengths)
    )

    width_structs = []
    for name, min_width in MINIMUM_WIDTHS.items():
        max_length = greatest(F.max(name), lit(len(label(name, labels))))
        width = greatest(
            least(max_length + WIDTH_PADDING, lit(MAXIMUM_WIDTH)), lit(min_width)
        )
        width_structs.append(
            struct(
                lit(name).alias("column_name"),
                max_length.alias("longest"),
                width.alias("width"),
            )
        )
    return (
        cells.groupBy("sheet")
        .agg(array(*width_structs).alias("columns"))
        .select("sheet", inline("columns"))
    )


def restated_subtotals(
    before: DataFrame, after: DataFrame, rules: PublisherRules
) -> DataFrame:
    """Compute subtotals ``after`` a load, with the slot count and revenue ``before`` it. A missing side gets zeros."""
    old_facts = cast_metrics(before).select(
        "day", "slot_name", col("id").alias("old_id"), col("revenue").alias("old")
    )
    combined = cast_metrics(after).unionByName(old_facts, allowMissingColumns=True)
    return (
        rules.assign(combined)
        .groupBy(*SUBTOTAL_KEY)
        .agg(
            count("old_id").alias("old_slots"),
            total(col("old")).alias("old_revenue"),
            count("id").alias("slot_count"),
            *report_totals(),
        )
    )
