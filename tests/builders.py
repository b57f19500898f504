"""Builders for small test input rows and tables."""

import json
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotmetrics.schemas import INPUT_TABLES

RULES = [(1, "alpha"), (2, "bravo"), (3, "星河")]
STARTED = datetime(2025, 4, 14, 12, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,6)": pa.decimal128(38, 6),
}


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, files=1, **tables) -> str:
    """Append rows to the input tables in ``data_dir`` as new files. Omitted tables are created empty if missing."""
    for name, schema in INPUT_TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            for file_index in range(files):
                arrow_table = make_arrow_table(
                    tables.get(name, [])[file_index::files], schema
                )
                # Write, then rename, so a running stream never sees a partially written file.
                pq.write_table(arrow_table, table_dir / "_draft")
                (table_dir / "_draft").rename(
                    table_dir / f"part-{time.time_ns()}.parquet"
                )
    return str(data_dir)


def make_fact(
    id, ds="20250330", pid="s1", name="alpha_feed", *, create_time=100, **metrics
):
    metric_values = {
        "requests": "100",
        "rate": "50.00%",
        "impressions": "10",
        "clicks": "1",
        "revenue": "1.5",
    } | metrics
    return (id, ds, pid, name, *metric_values.values(), create_time)


def item(pid="s1", ds="20250330", **fields):
    defaults = {"adzoneName": "alpha_feed", "qingqiupv": "200", "activeRatioDf": "0.5"}
    return {
        "ds": ds,
        "pid": pid,
        **defaults,
        "effectPv": "20",
        "effectClk": "2",
        "estIncome": "2.5",
    } | fields


def body(*items, error_code=None):
    return json.dumps(
        {
            "info": {"errorCode": error_code},
            "data": {"clickMonitorParamList": list(items)},
        }
    )


def response(
    run_id,
    slot_pos,
    body,
    error=None,
    *,
    account_id=1,
    pid="s1",
    day=date(2025, 3, 30),
    landed_at=STARTED,
):
    return (run_id, slot_pos, account_id, STARTED, landed_at, day, pid, body, error)
