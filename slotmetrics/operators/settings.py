"""Derive each account's settings from its log of form posts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    date_sub,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from slotmetrics import defaults
from slotmetrics.functions.forms import (
    parse_days_back,
    parse_recipients,
    split_slot_list,
    remove_carriage_returns,
)
from slotmetrics.operators.joins import join_lookup
from slotmetrics.operators.ordering import concat_ordered

# Routes that the settings forms post to.
UPDATE_SLOTS = "update_ad_slots"
UPDATE_RECIPIENTS = "update_email_recipients"
RESET_RECIPIENTS = "reset_email_recipients"
UPDATE_DAYS_BACK = "update_query_days"
RESET_DAYS_BACK = "reset_query_days"

POST_ORDER = ("posted_at", "post_id")
ADDRESS_SEPARATOR = ", "


def parse_settings_posts(
    posts: DataFrame, default_recipients: Sequence[str] = defaults.RECIPIENTS
) -> DataFrame:
    """Parse each post into ``slot_text``, ``addresses`` or ``days_back``. All three are null for an invalid post."""
    route = col("route")
    form_text = col("form_text")
    addresses = nullif(parse_recipients(form_text), array())
    return posts.withColumns(
        {
            "slot_text": when(
                route == UPDATE_SLOTS, remove_carriage_returns(form_text)
            ),
            "addresses": when(route == UPDATE_RECIPIENTS, addresses).when(
                route == RESET_RECIPIENTS, lit(list(default_recipients))
            ),
            "days_back": when(
                route == UPDATE_DAYS_BACK, parse_days_back(form_text)
            ).when(route == RESET_DAYS_BACK, defaults.DAYS_BACK),
        }
    )


def refused_posts(posts: DataFrame) -> DataFrame:
    """Return the invalid posts, each with its rejection ``reason``."""
    route = col("route")
    reason = (
        when(
            ~route.isin(UPDATE_SLOTS, UPDATE_RECIPIENTS, UPDATE_DAYS_BACK),
            "unknown_route",
        )
        .when(col("form_text").isNull(), "missing_field")
        .when(route == UPDATE_RECIPIENTS, "no_valid_address")
        .otherwise("invalid_look_back")
    )
    is_invalid = (
        col("slot_text").isNull()
        & col("days_back").isNull()
        & col("addresses").isNull()
    )
    return (
        parse_settings_posts(posts)
        .filter(is_invalid)
        .select(*posts.columns, reason.alias("reason"))
    )


def resolve_account_settings(
    posts: DataFrame, default_recipients: Sequence[str] = defaults.RECIPIENTS
) -> DataFrame:
    """Return one row per account with each setting's latest valid value or default, and rejected post counts.

    This is a single aggregation that does not depend on arrival order, so it also supports streaming.
    """

    def latest_valid_value(setting: str, value_col: str | None = None) -> Column:
        return max_by(
            value_col or setting, when(col(setting).isNotNull(), struct(*POST_ORDER))
        )

    def count_rejected(route: str, setting: str) -> Column:
        return count_if((col("route") == route) & col(setting).isNull())

    addresses = coalesce(latest_valid_value("addresses"), lit(list(default_recipients)))
    return (
        parse_settings_posts(posts, default_recipients)
        .groupBy("account_id")
        .agg(
            latest_valid_value("slot_text").alias("slot_text"),
            latest_valid_value("slot_text", "post_id").alias("slot_post_id"),
            coalesce(latest_valid_value("days_back"), lit(defaults.DAYS_BACK)).alias(
                "days_back"
            ),
            count_rejected(UPDATE_DAYS_BACK, "days_back").alias("refused_days_back"),
            array_join(addresses, ADDRESS_SEPARATOR).alias("recipients"),
            size(addresses).alias("recipient_count"),
            count_rejected(UPDATE_RECIPIENTS, "addresses").alias("refused_recipients"),
        )
    )


def filter_slot_list_posts(posts: DataFrame) -> DataFrame:
    """Return the posts that set a slot list."""
    return posts.filter((col("route") == UPDATE_SLOTS) & col("form_text").isNotNull())


def resolve_slot_lists(posts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the entries of each account's latest posted slot list, or its default list if none was posted."""
    list_posts = filter_slot_list_posts(posts)
    posted_slots = resolve_account_settings(list_posts).select(
        "account_id",
        posexplode(split_slot_list(col("slot_text"))).alias("slot_pos", "pid"),
        col("slot_post_id").alias("post_id"),
    )
    default_slots = join_lookup(
        slots, list_posts.select("account_id").distinct(), ["account_id"], "left_anti"
    )
    return posted_slots.unionByName(default_slots, allowMissingColumns=True)


def resolve_recipient_lists(
    posts: DataFrame, default_recipients: Sequence[str] = defaults.RECIPIENTS
) -> DataFrame:
    """Return each account's report recipients and its number of rejected recipient posts."""
    rejected_count = col("refused_recipients").alias("refused_posts")
    return resolve_account_settings(posts, default_recipients).select(
        "account_id", "recipients", "recipient_count", rejected_count
    )


def resolve_lookbacks(posts: DataFrame, as_of: date) -> DataFrame:
    """Return each account's lookback, its request date for ``as_of`` and its number of rejected lookback posts."""
    return resolve_account_settings(posts).select(
        "account_id",
        "days_back",
        date_sub(lit(as_of), "days_back").cast("string").alias("request_ds"),
        col("refused_days_back").alias("refused_posts"),
    )


def get_due_slots(posts: DataFrame, slots: DataFrame, as_of: date) -> DataFrame:
    """Return every slot list entry to fetch on ``as_of``, with its ``request_day``."""
    lookbacks = resolve_lookbacks(posts, as_of).select("account_id", "days_back")
    entries = join_lookup(
        resolve_slot_lists(posts, slots), lookbacks, ["account_id"], "left"
    )
    request_day = date_sub(lit(as_of), coalesce("days_back", lit(defaults.DAYS_BACK)))
    return entries.select(
        "account_id", "slot_pos", "pid", request_day.alias("request_day")
    )


def format_slot_lists(slots: DataFrame) -> DataFrame:
    """Format each account's slot list as text for the settings form, one entry per line."""
    concatenated = concat_ordered(slots, "account_id", "slot_pos", col("pid"), "\n")
    return concatenated.toDF("account_id", "list_text", "entry_count")
