"""Send report requests and write the raw responses to the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from slotmetrics.functions.dates import utc_now
from slotmetrics.operators.responses import deduplicate_response_scan
from slotmetrics.operators.runs import plan_requests
from slotmetrics.schemas import RESPONSE_KEY, RESPONSES_SCHEMA
from slotmetrics.sources.storage import list_directory
from slotmetrics.sources.tables import empty_dataframe
from slotmetrics.sources.upstream import Upstream
from slotmetrics.warehouse.layout import Warehouse

REQUESTS_SCHEMA = (
    "run_id bigint, slot_pos int, account_id bigint, started timestamp_ntz, request_day date, pid string, "
    "payload string"
)
LANDED_SCHEMA = f"{RESPONSES_SCHEMA}, payload string"

# Commit each task's output as soon as the task finishes, so its responses survive a later job failure.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def fetch_reports(
    warehouse: Warehouse,
    due_df: DataFrame,
    upstream: Upstream,
    started: datetime,
    purpose: str,
    num_waves: int = 1,
) -> DataFrame:
    """Send an upstream request for every due slot list entry and return the landed responses.

    ``started`` identifies the fetch. Requests are persisted before any is sent, so a retry with the same
    timestamp resumes them, even if ``due_df`` has changed, and sends only those without a landed response.
    A retry must pass the same ``purpose``, which prevents a different fetch from being mistaken for one.

    Requests are sent in ``num_waves`` batches. Each is written before the next starts, so more waves mean less
    work to repeat after a failure.
    """
    fetch_id = _format_fetch_id(started)
    requests_table = warehouse.table(
        f"requests/{fetch_id}", f"{REQUESTS_SCHEMA}, wave int", "wave"
    )
    if not requests_table.exists():
        wave = pmod(F.hash(*RESPONSE_KEY), lit(num_waves))
        requests_table.overwrite(
            plan_requests(due_df, started).withColumn("wave", wave), purpose=purpose
        )
    elif requests_table.version().marks["purpose"] != purpose:
        raise ValueError(
            f"a different fetch started at {started}; give this one another time"
        )

    landing_path = warehouse.path("landing", fetch_id)
    landed_df = _read_landed(warehouse.spark, landing_path)
    for wave in requests_table.partitions():
        pending_df = (
            requests_table.read([wave])
            .drop("wave")
            .join(landed_df, list(RESPONSE_KEY), "left_anti")
        )
        responses_df = upstream(pending_df).withColumn("landed_at", utc_now())
        responses_df.write.options(**_TASK_COMMIT_OPTIONS).parquet(
            landing_path, "append"
        )
    return read_fetched_responses(warehouse, started)


def read_fetched_responses(warehouse: Warehouse, started: datetime) -> DataFrame:
    """Return the landed responses of the fetch at ``started``, one row per request. Empty if no such fetch ran."""
    return deduplicate_response_scan(
        _read_landed(
            warehouse.spark, warehouse.path("landing", _format_fetch_id(started))
        )
    )


def _format_fetch_id(started: datetime) -> str:
    return f"{started:%Y%m%dT%H%M%S}"


def _read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    return (
        spark.read.schema(LANDED_SCHEMA).parquet(landing_path)
        if list_directory(spark, landing_path)
        else empty_dataframe(spark, LANDED_SCHEMA)
    )
