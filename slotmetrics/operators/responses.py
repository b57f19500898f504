"""Deduplicate and decode landed responses, and validate their items for storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from slotmetrics.functions.arrays import evaluate_once
from slotmetrics.functions.bodies import (
    ITEM_FIELDS,
    LOGIN_EXPIRED_CODE,
    FieldMapping,
    item_keys,
    parse_response,
)
from slotmetrics.functions.numbers import (
    default_if_blank,
    ratio_to_percent,
    to_number_or_null,
)
from slotmetrics.functions.reuse import built_once
from slotmetrics.operators.facts import exceeds_length_limits, with_day
from slotmetrics.operators.sieves import build_duplicate_key_filter
from slotmetrics.schemas import PROVENANCE_COLUMNS, RESPONSE_KEY

UNREADABLE_STATUSES = ("transport_error", "malformed")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per response key. When applied after decoding, only columns used downstream are shuffled."""
    return responses.dropDuplicates(list(RESPONSE_KEY))


def deduplicate_response_scan(responses: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_responses`, for input that is cheap to rescan. Only likely duplicates are shuffled."""
    duplicate_filter = build_duplicate_key_filter(responses, RESPONSE_KEY)
    return duplicate_filter.rest(responses).unionByName(
        deduplicate_responses(duplicate_filter.picked(responses))
    )


def decode_responses(responses: DataFrame, fields: FieldMapping = None) -> DataFrame:
    """Add ``error_code``, ``items``, ``item_count`` and ``status``. Stateless, so it also supports streaming.

    The status is the first of ``transport_error``, ``malformed``, ``not_logged_in``, ``empty`` and ``ok``
    that applies. A response that reports an expired login may still contain items.
    """
    status = (
        when(col("error").isNotNull(), "transport_error")
        .when(col("decoded").isNull(), "malformed")
        .when(col("error_code") == LOGIN_EXPIRED_CODE, "not_logged_in")
        .when(col("item_count") == 0, "empty")
        .otherwise("ok")
    )
    return (
        responses.withColumn("decoded", evaluate_once(_decode_body(item_keys(fields))))
        .select("*", "decoded.info.error_code", "decoded.data.items")
        .withColumn("item_count", coalesce(array_size("items"), lit(0)))
        .withColumn("status", status)
        .drop("decoded")
    )


def is_readable() -> Column:
    """Return whether a decoded response has no transport error and a well-formed body."""
    return ~col("status").isin(*UNREADABLE_STATUSES)


def is_login_expired() -> Column:
    """Return whether a decoded response reports an expired login."""
    return col("status") == "not_logged_in"


def is_accepted() -> Column:
    """Return whether an item passed validation and can be stored."""
    return col("verdict") == "accepted"


def validate_items(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode responses into one row per item, adding the item's fields, ``rate``, ``day`` and ``verdict``.

    A non-numeric ratio makes the rest of the response unreliable, so all later items are rejected too.
    Any other error rejects only that item. The response's ``pid`` is renamed to ``requested_pid``. With
    ``keep_empty``, a response without items produces one row with null ``item_pos`` and ``verdict``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    items = (
        decoded.withColumnRenamed("pid", "requested_pid")
        .withColumn("first_bad_pos", _first_invalid_ratio_index())
        .select("*", explode("items").alias("item_pos", "item"))
        .select("*", "item.*")
        .withColumn("rate", _rate_percent())
    )
    verdict = (
        when(col("item_pos").isNull(), None)
        .when(col("item_pos") > col("first_bad_pos"), "after_bad_ratio")
        .when(col("item_pos") == col("first_bad_pos"), "bad_ratio")
        .when(col("ds").isNull() | col("pid").isNull(), "missing_key")
        .when(exceeds_length_limits(ITEM_FIELDS.values()), "too_long")
        .when(col("day").isNull(), "bad_day")
        .otherwise("accepted")
    )
    return (
        with_day(items)
        .withColumn("verdict", verdict)
        .drop("items", "item", "first_bad_pos")
    )


def build_quarantine_rows(validated_items: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected items and unreadable responses, from items validated with ``keep_empty``.

    ``content`` holds the item's fields as JSON or, when ``item_pos`` is null, the transport error or raw body.
    """
    content = when(is_readable(), to_json(struct(*ITEM_FIELDS.values()))).otherwise(
        coalesce("error", "body")
    )
    return validated_items.filter(~is_readable() | ~is_accepted()).select(
        *PROVENANCE_COLUMNS,
        "landed_at",
        "request_day",
        "requested_pid",
        coalesce("verdict", "status").alias("reason"),
        content.alias("content"),
        col("started").cast("date").alias("run_date"),
    )


def repair_items(quarantined: DataFrame) -> DataFrame:
    """Parse quarantined items and repair their fields where possible, adding ``verdict`` and ``is_usable``.

    A missing date or slot defaults to the requested one, and a non-numeric ratio leaves the rate null.
    """
    parsed_item = from_json(
        "content", ", ".join(f"{name} string" for name in ITEM_FIELDS.values())
    )
    items = (
        quarantined.filter(col("item_pos").isNotNull())
        .withColumn("item", parsed_item)
        .select("*", "item.*")
    )
    repairs = {
        "ds": coalesce("ds", replace(col("request_day").cast("string"), lit("-"))),
        "pid": coalesce("pid", "requested_pid"),
        "rate": when(
            to_number_or_null(default_if_blank(col("ratio"))).isNotNull(),
            _rate_percent(),
        ),
    }
    is_usable = col("day").isNotNull() & ~exceeds_length_limits(
        ITEM_FIELDS.values()
    ).eqNullSafe(True)
    return with_day(items.withColumns(repairs)).withColumns(
        {"verdict": col("reason"), "is_usable": is_usable}
    )


@built_once
def _decode_body(keys: tuple[str, ...]) -> Column:
    return parse_response(when(col("error").isNull(), col("body")), keys)


@built_once
def _first_invalid_ratio_index() -> Column:
    invalid_flags = transform(
        "items", lambda item: to_number_or_null(default_if_blank(item.ratio)).isNull()
    )
    return nullif(array_position(invalid_flags, True), lit(0)) - 1


@built_once
def _rate_percent() -> Column:
    return ratio_to_percent(default_if_blank(col("ratio")))
