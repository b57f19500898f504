"""Per-account analytics on report deliveries, runs, logins and settings. Any input may be skewed by account."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    when,
)

from slotmetrics import defaults
from slotmetrics.functions.dates import time_to_seconds, second_of_day
from slotmetrics.functions.forms import split_slot_list
from slotmetrics.functions.totals import sum_subtotals
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import forward_fill
from slotmetrics.operators.responses import (
    decode_responses,
    is_readable,
    is_login_expired,
    deduplicate_responses,
)
from slotmetrics.operators.runs import OK
from slotmetrics.operators.settings import (
    ADDRESS_SEPARATOR,
    POST_ORDER,
    parse_settings_posts,
    resolve_recipient_lists,
    filter_slot_list_posts,
)
from slotmetrics.sources.storage import materialize


def outbox(summaries: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one message per account with a report, with its recipients, date range, row count and revenue."""
    reports = summaries.groupBy("account_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("row_count"),
        sum_subtotals(col("revenue")).alias("revenue"),
    )
    messages = reports.join(
        resolve_recipient_lists(posts).select("account_id", "recipients"),
        "account_id",
        "left",
    )
    return messages.fillna({"recipients": ADDRESS_SEPARATOR.join(defaults.RECIPIENTS)})


def outages(responses: DataFrame) -> DataFrame:
    """Find each account's streaks of consecutive runs in which every readable response reported an expired login."""
    runs = (
        deduplicate_responses(decode_responses(responses).filter(is_readable()))
        .groupBy("account_id", "run_id")
        .agg(
            F.min("started").alias("started"),
            bool_and(is_login_expired()).alias("locked_out"),
            count("*").alias("responses"),
            collect_set("request_day").alias("request_days"),
        )
    )
    # Filling in descending run order gives all runs of an outage the same recovery run, which is the grouping key.
    recovery_run = when(~col("locked_out"), struct("run_id", "started"))
    outage_runs = forward_fill(
        runs, "account_id", [desc("run_id")], recovery_run, "recovery"
    ).filter("locked_out")
    is_first_row_of_run = col("day_pos") == 0
    return (
        outage_runs.select(
            "*", posexplode("request_days").alias("day_pos", "request_day")
        )
        .groupBy("account_id", "recovery")
        .agg(
            F.min("run_id").alias("first_run_id"),
            min_by("started", "run_id").alias("began"),
            col("recovery.started").alias("recovered"),
            count_if(is_first_row_of_run).alias("run_count"),
            F.sum(when(is_first_row_of_run, col("responses"))).alias(
                "refused_responses"
            ),
            size(collect_set("request_day")).alias("days_missed"),
        )
        .drop("recovery")
    )


def missed_fetches(run_log: DataFrame, as_of: date) -> DataFrame:
    """Find dates from an account's first run through ``as_of`` with no successful scheduled run before report time."""
    start_seconds = second_of_day(col("started"))
    report_seconds = time_to_seconds(defaults.REPORT_TIME)
    scheduled = (start_seconds >= time_to_seconds(defaults.FETCH_TIME)) & (
        start_seconds < report_seconds
    )
    succeeded = col("status") == OK
    run_dates = run_log.groupBy(
        "account_id", col("started").cast("date").alias("run_date")
    ).agg(
        bool_or(scheduled).alias("was_tried"),
        bool_or(scheduled & succeeded).alias("was_fetched"),
        F.min(when(succeeded, col("started"))).alias("first_success"),
        F.min(
            when(succeeded & (start_seconds >= report_seconds), col("started"))
        ).alias("late_success"),
    )

    # There is now one row per account and run date. Each row also covers the following dates that have no runs.
    date_desc_window = Window.partitionBy("account_id").orderBy(desc("run_date"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    date_ranges = run_dates.withColumns(
        {
            "later_success": F.min("first_success").over(later_dates_window),
            "until": least(
                date_sub(F.min("run_date").over(later_dates_window), 1), lit(as_of)
            ),
        }
    )
    has_runs = col("days_after") == 0
    return (
        date_ranges.filter(col("run_date") <= as_of)
        .withColumn(
            "days_after", explode(sequence(lit(0), datediff("until", "run_date")))
        )
        .filter(~(has_runs & col("was_fetched")))
        .select(
            "account_id",
            date_add("run_date", "days_after").alias("run_date"),
            when(has_runs & col("was_tried"), "failed")
            .otherwise("no_run")
            .alias("reason"),
            coalesce(when(has_runs, col("late_success")), "later_success").alias(
                "next_success"
            ),
        )
    )


def list_changes(posts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the slots added or removed by each posted list, relative to the previous post or the default list."""

    def parse_pids(column_name: str) -> Column:
        return array_distinct(array_remove(split_slot_list(col(column_name)), ""))

    post_cols = ["post_id", "account_id", "posted_at"]
    lists = forward_fill(
        filter_slot_list_posts(posts),
        "account_id",
        POST_ORDER,
        col("form_text"),
        "previous_text",
    )
    is_first = col("previous_text").isNull()

    # Diff consecutive posts as arrays so that unchanged entries are never exploded into rows.
    added = array_except(parse_pids("form_text"), parse_pids("previous_text"))
    removed = array_except(parse_pids("previous_text"), parse_pids("form_text"))
    later_changes = (
        lists.filter(~is_first)
        .select(
            *post_cols,
            stack(lit(2), lit(True), added, lit(False), removed).alias(
                "is_listed", "pids"
            )
        )
        .select(*post_cols, explode("pids").alias("pid"), "is_listed")
    )

    # The default list is stored as rows and is unbounded in size, so diff it as rows rather than as an array.
    first_posts = materialize(lists.filter(is_first))
    posted_slots = first_posts.select(
        *post_cols,
        explode(parse_pids("form_text")).alias("pid"),
        lit(True).alias("is_listed")
    )
    default_slots = join_lookup(
        slots.filter(col("pid") != ""), first_posts.select(*post_cols), ["account_id"]
    )
    first_changes = (
        posted_slots.unionByName(
            default_slots.select(*post_cols, "pid", lit(False).alias("is_listed"))
        )
        .groupBy(*post_cols, "pid")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            bool_or(~col("is_listed")).alias("was_listed"),
        )
        .filter(col("is_listed") != col("was_listed"))
        .drop("was_listed")
    )
    change_kind = (
        when(col("is_listed"), "added").otherwise("removed").alias("change_kind")
    )
    return later_changes.unionByName(first_changes).select(
        "post_id", "pid", "account_id", "posted_at", change_kind
    )


def lookback_audit(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare the lookback each run used with the setting in effect when the run started."""
    first_request = [
        min_by(name, "slot_pos").alias(name)
        for name in ("account_id", "started", "request_day")
    ]
    runs = (
        responses.groupBy("run_id")
        .agg(*first_request)
        .withColumn("moment", col("started"))
    )
    settings = (
        parse_settings_posts(posts)
        .filter(col("days_back").isNotNull())
        .select(
            "account_id",
            col("posted_at").alias("moment"),
            struct("post_id", "days_back").alias("setting"),
        )
    )
    # Settings rows have a null run_id, so they sort before a run with the same timestamp.
    timeline = runs.unionByName(settings, allowMissingColumns=True)
    timeline = forward_fill(
        timeline,
        "account_id",
        ["moment", "run_id", "setting"],
        col("setting"),
        "in_force",
    )

    actual_days_back = datediff(col("started").cast("date"), "request_day")
    expected_days_back = coalesce("in_force.days_back", lit(defaults.DAYS_BACK))
    return timeline.filter(col("run_id").isNotNull()).select(
        "run_id",
        "account_id",
        actual_days_back.alias("used_days_back"),
        expected_days_back.alias("set_days_back"),
        "in_force.post_id",
        (actual_days_back == expected_days_back).alias("agrees"),
    )
