"""Test sending requests and landing the responses. These tests make no network calls."""

import io
import json
import urllib.error
import urllib.request
from datetime import time
from email.message import Message
from itertools import pairwise
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotmetrics.plans import ingest
from slotmetrics.sources.upstream import (
    Retries,
    cookie_from_environment,
    http_transport,
    live_upstream,
)
from tests.builders import make_fact, make_df
from tests.comparing import collect_rows

# Dummy cookie, not a real credential.
COOKIE = "session=not-a-real-one"
SLOTS = [(1, 0, "s1"), (1, 1, "down"), (1, 2, ""), (2**40, 0, "s1"), (2**40, 1, "s1")]


@pytest.fixture
def sent(tmp_path):
    """Return a log file that records one line per request received by the fake service."""
    log_path = tmp_path / "sent.log"
    log_path.touch()
    return log_path


@pytest.fixture
def service(sent):
    def transport(account_id, payload):
        request = json.loads(payload)
        with sent.open("a") as log_file:
            log_file.write(f"{payload}\n")
        if request["pid"] == "down":
            raise TimeoutError("timed out")
        fields = {
            "ds": request["ds"].replace("-", ""),
            "pid": request["pid"],
            "effectClk": account_id,
        }
        return json.dumps({"data": {"clickMonitorParamList": [fields]}})

    return live_upstream(transport, connections=2, retries=Retries(attempts=1))


def test_sends_each_request_once_and_isolates_failures(
    spark, data, warehouse, service, sent
):
    data_dir = data(slots=SLOTS)
    for _ in range(2):
        landed_df = ingest.daily_fetch(
            spark,
            data_dir,
            days_back=3,
            upstream=service,
            waves=2,
            warehouse=warehouse.location,
        )
        assert collect_rows(landed_df, "account_id", "slot_pos", "pid") == SLOTS
        assert collect_rows(landed_df.where("body is null"), "pid", "error") == [
            ("down", "timed out")
        ]
    payloads = [json.loads(line) for line in sent.read_text().splitlines()]
    assert len(payloads) == len(SLOTS)
    blank_pid_payload = {
        "ds": "2025-04-11",
        "pid": "",
        "type": "rtb",
        "mediaClick": "1",
        "mediaCost": "1",
        "mediaPV": "1",
    }
    assert blank_pid_payload in payloads


def test_interrupted_fetch_resends_only_pending_requests(
    spark, data, warehouse, service, sent
):
    landing_dir = Path(warehouse.path("landing"))

    def fail_after_other_task_writes(batches):
        for batch in batches:
            if 1 not in set(batch["account_id"]):
                for _ in range(600):
                    sleep(0 if any(landing_dir.glob("*/part-*")) else 0.1)
                raise InterruptedError("stopped by the test")
            yield batch

    def failing_upstream(requests_df):
        responses_df = requests_df.withColumns(
            {"body": lit("{}"), "error": lit(None).cast("string")}
        )
        partitioned_df = responses_df.repartitionByRange(2, "account_id")
        return partitioned_df.mapInPandas(
            fail_after_other_task_writes, responses_df.schema
        )

    data_dir = data(slots=SLOTS)
    with pytest.raises(Exception, match="stopped by the test"):
        ingest.daily_fetch(
            spark, data_dir, upstream=failing_upstream, warehouse=warehouse.location
        )
    landed_df = ingest.daily_fetch(
        spark, data_dir, upstream=service, warehouse=warehouse.location
    )
    assert collect_rows(landed_df, "account_id", "slot_pos", "pid") == SLOTS
    assert len(sent.read_text().splitlines()) == 2


def test_tasks_scale_with_request_count_and_respect_rate_limit(spark):
    schema = "run_id bigint, slot_pos int, account_id bigint, payload string"
    requests_df = make_df(
        spark, [(1, slot_pos, 1, "{}") for slot_pos in range(40)], schema
    )
    upstream = live_upstream(lambda *_: str(monotonic()), rate=20, requests_per_task=10)
    assert [
        upstream(requests_df.limit(count)).rdd.getNumPartitions() for count in (5, 40)
    ] == [1, 4]
    timestamps = [float(row.body) for row in upstream(requests_df).collect()]
    assert len(timestamps) == 40 and max(timestamps) - min(timestamps) >= 1.7


def test_request_is_retried_with_exponential_backoff_and_lands_once(
    spark, data, warehouse, tmp_path
):
    def transport(_, payload):
        log_path = tmp_path / json.loads(payload)["pid"]
        with log_path.open("a") as log_file:
            log_file.write(f"{monotonic()}\n")
        if log_path.name == "down" or (
            log_path.name == "shaky" and len(log_path.read_text().split()) < 3
        ):
            raise TimeoutError(f"attempt {len(log_path.read_text().split())}")
        return "{}"

    data_dir = data(slots=[(1, 0, "down"), (1, 1, "shaky"), (1, 2, "sound")])
    upstream = live_upstream(transport, retries=Retries(attempts=4, first_wait=0.2))
    for _ in range(2):
        landed_df = ingest.daily_fetch(
            spark, data_dir, upstream=upstream, warehouse=warehouse.location
        )
        assert collect_rows(landed_df, "slot_pos", "body", "error") == [
            (0, None, "attempt 4"),
            (1, "{}", None),
            (2, "{}", None),
        ]
    down_times, flaky_times, healthy_times = (
        list(map(float, (tmp_path / pid).read_text().split()))
        for pid in ("down", "shaky", "sound")
    )
    assert (len(down_times), len(flaky_times), len(healthy_times)) == (4, 3, 1)
    assert all(
        later - earlier >= min_delay
        for (earlier, later), min_delay in zip(pairwise(down_times), (0.1, 0.2, 0.4))
    )


@pytest.mark.parametrize(
    "hints, attempts, answer",
    [
        ({"is_final": True}, 1, (None, "busy")),
        ({"body": "<html>", "retry_after": 3600}, 3, ("<html>", None)),
    ],
)
def test_error_can_disable_retries_or_provide_response_body(
    spark, sent, hints, attempts, answer
):
    def transport(*_):
        with sent.open("a") as log_file:
            log_file.write(f"{monotonic()}\n")
        error = ConnectionError("busy")
        vars(error).update(hints)
        raise error

    request_df = make_df(
        spark,
        [(1, 0, 1, "{}")],
        "run_id bigint, slot_pos int, account_id bigint, payload string",
    )
    assert collect_rows(
        live_upstream(transport, retries=Retries(3, 0, 0.2))(request_df),
        "body",
        "error",
    ) == [answer]
    timestamps = list(map(float, sent.read_text().split()))
    assert len(timestamps) == attempts and all(
        0.2 <= later - earlier < 60 for earlier, later in pairwise(timestamps)
    )


def test_rejects_rerun_with_different_lookback(spark, data, warehouse):
    data_dir = data(slots=SLOTS)
    ingest.daily_fetch(spark, data_dir, warehouse=warehouse.location)
    with pytest.raises(ValueError, match="different fetch"):
        ingest.daily_fetch(spark, data_dir, days_back=2, warehouse=warehouse.location)


def test_backfill_requests_only_missing_days(spark, data, warehouse, service, sent):
    data_dir = data(
        slots=[(1, 0, "s1"), (1, 1, "s1"), (1, 2, "down"), (1, 3, "")],
        slot_facts=[make_fact(1, "20250401")],
    )
    first_run_df = ingest.backfill_missing_days(
        spark, data_dir, upstream=service, warehouse=warehouse.location
    )
    assert collect_rows(
        first_run_df, F.sum("request_count"), F.sum("still_missing")
    ) == [(59, 30)]
    second_run_df = ingest.backfill_missing_days(
        spark, data_dir, at=time(14), upstream=service, warehouse=warehouse.location
    )
    assert collect_rows(
        second_run_df, F.sum("request_count"), F.sum("still_missing")
    ) == [(30, 30)]
    assert len(sent.read_text().splitlines()) == 89


def test_http_transport_posts_json_and_redacts_cookie_from_response(monkeypatch):
    def fake_urlopen(request, timeout):
        text = f"{request.get_method()} {request.data.decode()} {request.get_header('Cookie')} {timeout}"
        raise urllib.error.HTTPError(
            request.full_url, 403, "Forbidden", Message(), io.BytesIO(text.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        http_transport("https://reports.example", lambda _: COOKIE, 5)(1, "{}")
        == "POST {} [redacted] 5"
    )


def test_http_transport_raises_retryable_error_when_service_is_unavailable(monkeypatch):
    def fake_urlopen(request, timeout):
        headers = Message()
        headers["Retry-After"] = "7"
        raise urllib.error.HTTPError(
            request.full_url, 502, "Bad Gateway", headers, io.BytesIO(COOKIE.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(ConnectionError) as exc_info:
        http_transport("https://reports.example", lambda _: COOKIE)(1, "{}")
    assert vars(exc_info.value) == {"body": "[redacted]", "retry_after": 7}


@pytest.mark.parametrize("failure", [OSError, ValueError])
def test_http_transport_redacts_cookie_from_errors(monkeypatch, failure):
    def fake_urlopen(request, timeout):
        raise failure(f"refused {request.get_header('Cookie')} after {timeout}")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(ConnectionError) as exc_info:
        http_transport("https://reports.example", lambda _: COOKIE)(1, "{}")
    assert COOKIE not in str(exc_info.value)


def test_account_cookie_overrides_shared_cookie(monkeypatch):
    # Both cookies are dummy values.
    monkeypatch.setenv("TEST_COOKIE", "shared")
    monkeypatch.setenv("TEST_COOKIE_7", "own")
    assert [
        cookie_from_environment("TEST_COOKIE")(account_id) for account_id in (7, 8)
    ] == ["own", "shared"]
