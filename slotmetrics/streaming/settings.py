"""Streaming queries that maintain account settings from posted forms."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotmetrics.operators.settings import resolve_account_settings, refused_posts
from slotmetrics.streaming.runner import start_query, make_account_upsert_handler
from slotmetrics.warehouse.layout import Warehouse


def start_settings_stream(
    posts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update each setting from its latest valid post by event time, regardless of arrival order."""
    settings_df = resolve_account_settings(posts).select(
        "account_id", "slot_text", "days_back", "recipients"
    )
    return start_query(
        settings_df,
        warehouse,
        "settings",
        make_account_upsert_handler(warehouse.settings),
        interval,
        "update",
    )


def start_rejected_posts_stream(
    posts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Quarantine each rejected post exactly once, with its rejection reason."""

    def quarantine_batch(rejected_df: DataFrame, _batch_id: int) -> None:
        warehouse.refused_posts.append_new(rejected_df, ["post_id"])

    return start_query(
        refused_posts(posts), warehouse, "refused_posts", quarantine_batch, interval
    )
