"""Inspect landed responses and preview the effect of loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from slotmetrics.functions.bodies import field_types, item_shapes
from slotmetrics.functions.numbers import safe_divide, to_number_or_null
from slotmetrics.operators.facts import differing_columns
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import last_per_key
from slotmetrics.operators.responses import (
    decode_responses,
    is_accepted,
    validate_items,
    deduplicate_responses,
)
from slotmetrics.schemas import (
    FACT_KEY,
    FACT_VALUES,
    ITEM_KEY,
    REPORT_COLUMNS,
    RESPONSE_KEY,
)
from slotmetrics.sources.storage import materialize


def response_statuses(responses: DataFrame) -> DataFrame:
    """Return the status, error code and item count of each response."""
    decoded = deduplicate_responses(decode_responses(responses))
    return decoded.select(*RESPONSE_KEY, "pid", "status", "error_code", "item_count")


def verdicts(responses: DataFrame) -> DataFrame:
    """Return each item as it would be stored, with its validation result."""
    return validate_items(deduplicate_responses(decode_responses(responses))).select(
        *ITEM_KEY, *REPORT_COLUMNS, "verdict"
    )


def change_feed(responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each key that a load would upsert as ``insert``, ``update`` or ``same``."""
    accepted = verdicts(responses).filter(is_accepted())
    incoming = materialize(
        last_per_key(
            accepted, FACT_KEY, ITEM_KEY, FACT_VALUES, count("*").alias("item_count")
        )
    )
    affected_days = [row.ds for row in incoming.select("ds").distinct().collect()]
    existing = last_per_key(
        facts.filter(col("ds").isin(affected_days)), FACT_KEY, ["id"], FACT_VALUES
    )

    old, new = col("old"), col("new")
    return (
        incoming.select(*FACT_KEY, "item_count", struct(*FACT_VALUES).alias("new"))
        .join(
            existing.select(*FACT_KEY, struct(*FACT_VALUES).alias("old")),
            list(FACT_KEY),
            "left",
        )
        .select(
            *FACT_KEY,
            when(old.isNull(), "insert")
            .when(old == new, "same")
            .otherwise("update")
            .alias("change_kind"),
            when(old.isNull(), "")
            .otherwise(differing_columns("old", "new", FACT_VALUES))
            .alias("changed_columns"),
            "item_count",
            to_number_or_null(old.revenue).alias("old_revenue"),
            to_number_or_null(new.revenue).alias("new_revenue"),
        )
    )


def run_audit(responses: DataFrame) -> DataFrame:
    """Count response and item outcomes per run. A run with no errors and no accepted items is a silent failure."""
    is_first_row_of_response = coalesce("item_pos", lit(0)) == 0
    is_unrequested = (col("pid") != col("requested_pid")) | (
        col("day") != col("request_day")
    )
    return (
        validate_items(
            deduplicate_responses(decode_responses(responses)), keep_empty=True
        )
        .groupBy("run_id")
        .agg(
            count_if(is_first_row_of_response).alias("response_count"),
            count_if(is_first_row_of_response & (col("status") == "ok")).alias(
                "ok_responses"
            ),
            count_if(is_accepted()).alias("accepted_items"),
            count_if(~is_accepted()).alias("rejected_items"),
            count_if(is_accepted() & is_unrequested).alias("stray_items"),
            ((count("error") == 0) & (count_if(is_accepted()) == 0)).alias(
                "silent_failure"
            ),
        )
    )


def field_drift(responses: DataFrame) -> DataFrame:
    """Track schema drift: the count and share of each run date's items that have each field and JSON type."""
    non_empty_responses = decode_responses(responses).filter(col("item_count") > 0)
    schema_counts = materialize(
        deduplicate_responses(
            non_empty_responses.withColumn("shapes", item_shapes(col("body")))
        )
        .select(
            col("started").cast("date").alias("run_date"),
            explode("shapes").alias("shape"),
        )
        .groupBy("run_date", "shape")
        .count()
    )
    field_counts = (
        schema_counts.select("run_date", "count", inline(field_types(col("shape"))))
        .groupBy("run_date", "field_name", "json_type")
        .agg(F.sum("count").alias("item_count"))
    )
    totals = schema_counts.groupBy("run_date").agg(F.sum("count").alias("all_items"))
    item_share = safe_divide(col("item_count"), col("all_items"))
    return (
        join_lookup(field_counts, totals, ["run_date"])
        .withColumn("item_share", item_share)
        .drop("all_items")
    )
