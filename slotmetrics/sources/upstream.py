"""Upstream implementations that fetch responses to report requests.

An upstream is any function that takes a DataFrame of requests and returns it with ``body`` and ``error``
columns added. The fetch jobs accept the implementations in this module or a custom one.
"""

import math
import os
import random
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from slotmetrics.operators.joins import salted_join
from slotmetrics.operators.ordering import last_per_key
from slotmetrics.operators.sieves import build_key_filter
from slotmetrics.schemas import RESPONSE_KEY

Upstream = Callable[[DataFrame], DataFrame]

# Sends one account's JSON payload and returns the response body, or raises. Optional exception attributes:
# is_final (not retryable), retry_after (in seconds), and body (stored as the response if the last attempt fails).
Transport = Callable[[int, str], str | None]

NO_RESPONSE_ERROR = "no answer"

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Retries:
    """Exponential backoff with up to ``attempts`` tries. The delay starts near ``first_wait`` seconds and doubles."""

    attempts: int = 3
    first_wait: float = 0.5
    longest_wait: float = 30.0

    def __post_init__(self):
        if self.attempts < 1 or not 0 <= self.first_wait <= self.longest_wait:
            raise ValueError(
                "a request needs an attempt, and the first wait must lie between 0 and the longest"
            )

    def waits(self) -> list[float]:
        """Return the backoff delay in seconds before each retry. Jitter later shortens each by up to half."""
        return [
            min(self.first_wait * 2**retry_index, self.longest_wait)
            for retry_index in range(self.attempts - 1)
        ]


def recorded_upstream(responses: DataFrame) -> Upstream:
    """Create an upstream that replays recorded responses offline, for dry runs and warehouse rebuilds.

    Each request gets the latest response recorded for its account, slot and day, or else the error ``no answer``.
    """
    join_keys = ["account_id", "pid", "request_day"]

    def fetch_responses(requests: DataFrame) -> DataFrame:
        first_day, last_day = requests.agg(
            F.min("request_day"), F.max("request_day")
        ).first()
        in_range_df = responses.where(
            col("request_day").between(lit(first_day), lit(last_day))
        )
        candidates_df = build_key_filter(requests, join_keys).picked(in_range_df)
        latest_df = last_per_key(
            candidates_df, join_keys, RESPONSE_KEY, ["body", "error"]
        ).withColumn("found", lit(True))
        error = when(col("found"), col("error")).otherwise(NO_RESPONSE_ERROR)
        return salted_join(requests, latest_df, join_keys, "left").select(
            *requests.columns, "body", error.alias("error")
        )

    return fetch_responses


def live_upstream(
    transport: Transport,
    connections: int = 4,
    rate: float | None = None,
    requests_per_task: int = 200,
    retries: Retries = Retries(),
) -> Upstream:
    """Create an upstream that calls ``transport`` on the executors, with up to ``connections`` concurrent calls per task.

    The task count scales with the request count, so a failed task resends only about ``requests_per_task`` requests.
    ``rate`` limits the attempts per second; it is divided among the tasks that the cluster can run concurrently when
    the fetch starts. A request that raises is retried, and only its last exception is recorded as its ``error``.
    A failed request does not affect the others.
    """
    backoff_delays = retries.waits()
    max_delay = retries.longest_wait

    def fetch_responses(requests: DataFrame) -> DataFrame:
        num_tasks = max(1, math.ceil(requests.count() / requests_per_task))
        throttle_seconds = (
            min(num_tasks, requests.sparkSession.sparkContext.defaultParallelism) / rate
            if rate
            else 0
        )

        # Nested so that Spark serializes it by value: executors do not need this package installed.
        def fetch_partition(batches):
            throttle_lock = threading.Lock()

            def send_with_retries(account_id, payload):
                for delay in [*backoff_delays, None]:
                    with throttle_lock:
                        time.sleep(throttle_seconds)
                    try:
                        return transport(int(account_id), payload), None
                    except Exception as exc:
                        if delay is None or getattr(exc, "is_final", False):
                            body, error = (
                                getattr(exc, "body", None),
                                str(exc) or type(exc).__name__,
                            )
                            return (
                                (body, None) if isinstance(body, str) else (None, error)
                            )
                        # Add jitter so that requests that failed together do not retry at the same time.
                        retry_after = getattr(exc, "retry_after", None) or 0
                        time.sleep(
                            min(
                                max(delay * random.uniform(0.5, 1), retry_after),
                                max_delay,
                            )
                        )

            with ThreadPoolExecutor(connections) as pool:
                for batch in batches:
                    results = list(
                        pool.map(
                            send_with_retries, batch["account_id"], batch["payload"]
                        )
                    )
                    yield batch.assign(
                        body=[body for body, _ in results],
                        error=[error for _, error in results],
                    )

        schema = StructType(
            [
                *requests.schema,
                StructField("body", StringType()),
                StructField("error", StringType()),
            ]
        )
        return requests.repartition(num_tasks, *RESPONSE_KEY).mapInPandas(
            fetch_partition, schema
        )

    return fetch_responses


def http_transport(
    url: str, get_cookie: Callable[[int], str], timeout_seconds: float = 30
) -> Transport:
    """Create a transport that POSTs each payload to ``url`` with the account's session cookie.

    The cookie is looked up on the executor for each request, so it never appears in a query plan or column, and
    it is redacted from any body or error that echoes it. The body of an HTTP error response is kept;
    for ``RETRYABLE_STATUSES``, only once all retries have failed as well.
    """

    def post(account_id: int, payload: str) -> str:
        cookie = get_cookie(account_id)

        def redact_cookie(text: str) -> str:
            return text.replace(cookie, "[redacted]") if cookie else text

        def make_error(message: str, **attributes: object) -> ConnectionError:
            error = ConnectionError(redact_cookie(message))
            vars(error).update(attributes)
            return error

        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Cookie", cookie)
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as error_response:
            response = error_response
        except ValueError:
            raise make_error(
                "the address or the cookie is not valid in a request", is_final=True
            ) from None
        except Exception as exc:
            raise make_error(str(exc)) from None
        with response:
            body = redact_cookie(
                response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
            )
        if response.status in RETRYABLE_STATUSES:
            retry_after = response.headers.get("Retry-After", "")
            raise make_error(
                f"status {response.status}",
                body=body,
                retry_after=int(retry_after) if retry_after.isdecimal() else None,
            )
        return body

    return post


def cookie_from_environment(env_var: str) -> Callable[[int], str]:
    """Create a cookie lookup that reads ``<env_var>_<account_id>`` on the executor, falling back to ``<env_var>``."""
    return (
        lambda account_id: os.environ.get(f"{env_var}_{account_id}")
        or os.environ[env_var]
    )
