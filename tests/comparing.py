"""Helpers for collecting results and comparing them against DuckDB."""

import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql.functions import col

from slotmetrics.schemas import INPUT_TABLES
from tests.builders import make_df

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def sort_rows(found):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, found), key=sort_key)


def collect_rows(df, *columns):
    """Collect the rows of ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function to each string and return the results in input order."""
    df = make_df(spark, list(enumerate(texts)), "place int, text string").repartition(1)
    return [
        value
        for _, value in sorted(df.select("place", column_fn(col("text"))).collect())
    ]


def connect(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        table_path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection


def assert_matches_sql(df, query, data_dir):
    expected = connect(data_dir).sql(query)
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    actual_rows = collect_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def read_export(export_dir):
    """Read the header and rows of a CSV export without using Spark."""
    header, rows = None, []
    for part_path in sorted(Path(export_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        rows += part_rows
    return header, rows


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
