"""Data quality checks for the stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from slotmetrics import defaults
from slotmetrics.functions.dates import (
    SECONDS_PER_DAY,
    time_to_seconds,
    midnight_epoch_seconds,
    parse_day,
)
from slotmetrics.functions.numbers import NUMBER_TYPE, parse_metric, to_number_or_null
from slotmetrics.functions.totals import total
from slotmetrics.operators.facts import (
    current_facts,
    filter_dated_facts,
    with_day,
    cast_metrics,
)
from slotmetrics.operators.ordering import last_per_key, top_n_per_group
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.report import SUBTOTAL_KEY
from slotmetrics.schemas import METRICS, SUMMED_METRICS


def quality_profile(facts: DataFrame) -> DataFrame:
    """Profile each metric per stored date: null, empty, parseable, unparseable and zero counts, plus min and max."""
    profiles = []
    for name in METRICS:
        raw_value = col(name)
        parsed_value = col(f"{name}_value")
        profile = struct(
            lit(name).alias("metric"),
            parse_day(col("ds")).isNotNull().alias("has_day"),
            count_if(raw_value.isNull()).alias("null_count"),
            count_if(raw_value == "").alias("empty_count"),
            count(parsed_value).alias("readable_count"),
            count_if((raw_value != "") & parsed_value.isNull()).alias("junk_count"),
            count_if(parsed_value == 0).alias("zero_count"),
            F.min(parsed_value).cast(NUMBER_TYPE).alias("lowest"),
            F.max(parsed_value).cast(NUMBER_TYPE).alias("highest"),
        )
        profiles.append(profile)
    typed_facts = facts.withColumns(
        {f"{name}_value": parse_metric(name) for name in METRICS}
    )
    return (
        typed_facts.groupBy("ds")
        .agg(array(*profiles).alias("profiles"))
        .select("ds", inline("profiles"))
    )


def implausible(facts: DataFrame) -> DataFrame:
    """Return one row per fact and failed sanity check. Non-numeric metric values do not fail any check."""
    checks = {
        "no_day": col("day").isNull(),
        "future_day": midnight_epoch_seconds(col("day")) > col("create_time"),
        "negative": least(*SUMMED_METRICS) < 0,
        "impressions_over_requests": col("impressions") > col("requests"),
        "clicks_over_impressions": col("clicks") > col("impressions"),
        "rate_over_100": col("rate") > 100,
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("finding")
    return (
        cast_metrics(with_day(facts))
        .select("id", finding, "ds", "pid")
        .filter(col("finding").isNotNull())
    )


def inflation(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Compare each reported subtotal with the same subtotal excluding superseded records."""
    columns = ["day", "slot_name", "revenue"]
    # Union the two sides instead of flagging each fact, to avoid a self-join.
    reported = filter_dated_facts(facts).select(
        *columns, lit(False).alias("is_current")
    )
    current = current_facts(facts, "slot_name", "revenue").select(
        *columns, lit(True).alias("is_current")
    )
    is_current = col("is_current")
    return (
        cast_metrics(rules.assign(reported.unionByName(current)))
        .groupBy(*SUBTOTAL_KEY)
        .agg(
            count_if(~is_current).alias("fact_count"),
            count_if(is_current).alias("current_count"),
            total(when(~is_current, col("revenue"))).alias("reported_revenue"),
            total(when(is_current, col("revenue"))).alias("current_revenue"),
        )
        .withColumn(
            "excess_revenue", try_subtract("reported_revenue", "current_revenue")
        )
    )


def corrections(facts: DataFrame, rules: PublisherRules) -> DataFrame:
    """Compare first-reported and current revenue per day and publisher, counting late-arriving and restated slots."""
    report_cutoff = (
        midnight_epoch_seconds(col("day"))
        + SECONDS_PER_DAY
        + time_to_seconds(defaults.REPORT_TIME)
    )
    reported_version = max_by(
        struct("revenue"), when(col("create_time") <= report_cutoff, col("id"))
    )
    slots = last_per_key(
        filter_dated_facts(facts),
        ["day", "pid"],
        ["id"],
        ["slot_name", "revenue"],
        reported_version.alias("first"),
    )
    was_reported = col("first").isNotNull()
    return (
        cast_metrics(rules.assign(slots))
        .withColumn("first_revenue", to_number_or_null(col("first.revenue")))
        .groupBy(*SUBTOTAL_KEY)
        .agg(
            count("*").alias("slot_count"),
            count_if(~was_reported).alias("late_slots"),
            count_if(
                was_reported & ~col("first_revenue").eqNullSafe(col("revenue"))
            ).alias("restated_slots"),
            total(col("first_revenue")).alias("first_revenue"),
            total(col("revenue")).alias("final_revenue"),
        )
    )


def sample_subtotals(
    facts: DataFrame, rules: PublisherRules, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample ``size`` current facts per subtotal group. Ranking by a hash of the id makes the sample deterministic."""
    current = rules.assign(current_facts(facts, "id", "slot_name", "revenue"))
    sizes = current.groupBy(*SUBTOTAL_KEY).agg(count("*").alias("group_size"))
    sample = top_n_per_group(
        current, SUBTOTAL_KEY, [xxhash64(lit(seed), "id"), "id"], size, "draw_no"
    )
    return sample.join(sizes, list(SUBTOTAL_KEY)).select(
        *SUBTOTAL_KEY, "draw_no", "id", "pid", "revenue", "group_size"
    )
