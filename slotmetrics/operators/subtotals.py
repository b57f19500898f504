"""Incrementally maintained subtotals per day and publisher, supporting inserts and retractions.

Full-precision sums are stored alongside the reported metrics, so counts are truncated and the mean rate is rounded
only once, regardless of how many updates were applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from slotmetrics.functions.reuse import built_once
from slotmetrics.functions.totals import percent_from_sum, total, sum_subtotals
from slotmetrics.operators.facts import cast_metrics
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.report import SUBTOTAL_KEY
from slotmetrics.schemas import COUNT_METRICS, SUMMED_METRICS


def compute_partial_sums(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Aggregate facts into partial sums per day and publisher. Rows flagged ``is_retracted`` are subtracted."""
    return (
        cast_metrics(rules.assign(facts))
        .groupBy(*SUBTOTAL_KEY)
        .agg(*_signed_aggregates("is_retracted" in facts.columns))
    )


def add_sums(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge partial sums into stored subtotals and recompute the metrics. Groups with no facts left are dropped."""
    groups = stored.select(added.columns).union(added).groupBy(*SUBTOTAL_KEY)
    sums = groups.agg(
        *(F.sum(name).alias(name) for name in ("fact_count", "rate_count", "rate_sum")),
        *(
            sum_subtotals(col(f"{name}_sum")).alias(f"{name}_sum")
            for name in SUMMED_METRICS
        ),
    )
    counts = {name: col(f"{name}_sum").try_cast("bigint") for name in COUNT_METRICS}
    rate = percent_from_sum(
        when(col("rate_count") > 0, col("rate_sum")), col("rate_count")
    )
    return sums.filter(col("fact_count") > 0).withColumns(
        {**counts, "rate": rate, "revenue": col("revenue_sum")}
    )


@built_once
def _signed_aggregates(has_retractions: bool) -> tuple[Column, ...]:
    def apply_sign(value: Column) -> Column:
        return (
            when(col("is_retracted"), -value).otherwise(value)
            if has_retractions
            else value
        )

    return (
        F.sum(apply_sign(lit(1))).alias("fact_count"),
        F.sum(apply_sign(col("rate").isNotNull().cast("int"))).alias("rate_count"),
        F.sum(apply_sign(col("rate"))).alias("rate_sum"),
        *(total(apply_sign(col(name))).alias(f"{name}_sum") for name in SUMMED_METRICS),
    )
