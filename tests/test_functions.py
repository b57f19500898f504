"""Test column functions against known values and pure Python reference implementations."""

import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from slotmetrics.functions import dates, forms, numbers, totals, urls
from tests.builders import make_df
from tests.comparing import evaluate_column_function, collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def number_in_python(text):
    if (
        not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
        or abs(float(text)) > 1e23
    ):
        return None
    value = Decimal(text.strip()).quantize(
        Decimal("1e-6"), ROUND_HALF_UP, Context(prec=60)
    )
    return value if value.copy_abs() < 10**22 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_or_null(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "10.6": "10.6",
        "1e3": "1000",
        "7.": "7",
        " +.5 ": "0.5",
        "-0.0000005": "-0.000001",
        "9" * 22: "9" * 22,
    }
    edge_cases = {"1e-999999999": "0", "0e99999999999": "0"}
    invalid_inputs = [
        None,
        "",
        "1,024",
        "NaN",
        "inf",
        "12d",
        "\t5",
        "5\n",
        "٣",
        "1e22",
        "1e2147483647",
        "9" * 22 + ".9999995",
    ]
    actual = evaluate_column_function(
        spark, numbers.to_number_or_null, [*valid_cases, *edge_cases, *invalid_inputs]
    )
    assert actual == [
        *map(Decimal, (valid_cases | edge_cases).values()),
        *[None] * len(invalid_inputs),
    ]


@few_examples
@given(st.lists(st.text("0019955..eE+- ", max_size=9), min_size=200, max_size=200))
def test_number_parsing_matches_python_reference(spark, inputs):
    assert evaluate_column_function(spark, numbers.to_number_or_null, inputs) == [
        *map(number_in_python, inputs)
    ]


def test_parse_percent(spark):
    invalid_inputs = [
        None,
        "-5%",
        "12.5",
        "%",
        ".%",
        "1.2.3%",
        "5 %",
        "nan%",
        "1e1%",
        "5%\n",
        "50％",
        "1000000000000%",
    ]
    actual = evaluate_column_function(
        spark, numbers.parse_percent, ["71.34%", ".5%", "5.%", "%5%", *invalid_inputs]
    )
    assert actual == [
        Decimal("71.34"),
        Decimal("0.5"),
        5,
        5,
        *[None] * len(invalid_inputs),
    ]


def test_only_null_and_empty_strings_are_blank(spark):
    assert evaluate_column_function(
        spark, numbers.default_if_blank, [None, "", " ", "7"]
    ) == ["0", "0", " ", "7"]


def test_ratio_to_percent_matches_printf_for_all_five_decimal_ratios(spark):
    inputs = [f"{step / 100_000:.5f}" for step in range(100_001)]
    assert evaluate_column_function(spark, numbers.ratio_to_percent, inputs) == [
        f"{float(text) * 100:.2f}%" for text in inputs
    ]


def test_ratio_to_percent_matches_printf_for_signed_and_extreme_values(spark):
    inputs = ["-0", "-0.00001", " -0.12345 ", "+1.5", "0.99999", "1e-400", "9" * 22]
    inputs += [repr(math.pi**power) for power in range(-20, 44)]
    assert evaluate_column_function(spark, numbers.ratio_to_percent, inputs) == [
        f"{float(text) * 100:.2f}%" for text in inputs
    ]


def test_ratio_to_percent_returns_null_for_invalid_input(spark):
    assert set(
        evaluate_column_function(
            spark, numbers.ratio_to_percent, [None, " ", "0.5f", "NaN", "1e22", "0x1p3"]
        )
    ) == {None}


def test_counts_are_truncated_after_summing_and_overflow_to_null(spark):
    rows = [
        ("cut", "10.6"),
        ("cut", "10.6"),
        ("junk", "x"),
        ("negative", "-1.9"),
        ("huge", "9e18"),
        ("huge", "9e18"),
    ]
    df = make_df(spark, rows, "name string, text string")
    sums_df = df.groupBy("name").agg(
        totals.truncated_sum(numbers.to_number_or_null(col("text")))
    )
    assert dict(collect_rows(sums_df)) == {
        "cut": 21,
        "junk": 0,
        "negative": -1,
        "huge": None,
    }


@few_examples
@given(
    st.lists(
        st.lists(st.integers(0, 40) | st.integers(0, 10**14), max_size=4),
        min_size=50,
        max_size=50,
    )
)
def test_mean_percent_uses_exact_half_even_rounding(spark, groups):
    rows = [
        (key, f"{Decimal(value * 5) / 1000:f}%")
        for key, group in enumerate(groups)
        for value in group
    ]
    df = make_df(
        spark,
        [*rows, *((key, "junk") for key in range(len(groups)))],
        "key int, text string",
    )
    means_df = df.groupBy("key").agg(
        totals.mean_percent(numbers.parse_percent(col("text")))
    )
    basis_points = [
        round(Fraction(sum(group), 2 * len(group))) if group else None
        for group in groups
    ]
    expected = [
        "nan%" if mean is None else f"{mean // 100}.{mean % 100:02}%"
        for mean in basis_points
    ]
    assert [mean for _, mean in collect_rows(means_df)] == expected


def test_parse_and_format_day(spark):
    invalid_inputs = [
        None,
        "",
        "20250229",
        "2025-03-30",
        "2025033",
        "20250330 ",
        "20250330\n",
        "00000101",
        "２０２５０３３０",
    ]
    actual = evaluate_column_function(
        spark,
        lambda ds: dates.format_date(dates.parse_day(ds)),
        ["20240229", "00010101", *invalid_inputs],
    )
    assert actual == ["2024/02/29", "0001/01/01", *[None] * len(invalid_inputs)]


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    rows = [
        (datetime(1969, 12, 31, 23, 59, 59, 500),),
        (datetime(2025, 3, 30, 2, 30, 0, 999_999),),
    ]
    timestamp_col = col("moment")
    columns = [
        dates.epoch_seconds(timestamp_col),
        dates.format_timestamp(timestamp_col),
        dates.hour_start(timestamp_col),
    ]
    assert collect_rows(make_df(spark, rows, "moment timestamp_ntz"), *columns) == [
        (-1, "1969-12-31 23:59:59", datetime(1969, 12, 31, 23)),
        (1743301800, "2025-03-30 02:30:00", datetime(2025, 3, 30, 2)),
    ]


def test_utc_now_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    [(now,)] = collect_rows(spark.range(1), dates.utc_now())
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_lookback_date_returns_single_day():
    assert [dates.lookback_date(date(2025, 3, 1), days) for days in (1, 30)] == [
        date(2025, 2, 28),
        date(2025, 1, 30),
    ]


@pytest.mark.parametrize("days_back", [0, 31, -1, 1.5, "2"])
def test_lookback_date_rejects_invalid_days_back(days_back):
    with pytest.raises(ValueError, match="look-back"):
        dates.lookback_date(date(2025, 3, 1), days_back)


def test_parse_days_back(spark):
    invalid_inputs = [None, "", "0", "31", "+2", " 2", "2\n", "2.0", "٣", "9" * 30]
    assert evaluate_column_function(
        spark, forms.parse_days_back, ["30", "0" * 40 + "7", *invalid_inputs]
    ) == [30, 7, *[None] * len(invalid_inputs)]


def test_split_slot_list_preserves_whitespace_and_empty_entries(spark):
    assert evaluate_column_function(
        spark, forms.split_slot_list, ["a\r\n\r\n a\n", ""]
    ) == [["a", "", " a", ""], [""]]


def test_recipients_are_trimmed_validated_and_deduplicated(spark):
    text = "b@example.com \r\nbad\n\n　B@example.com\xa0\nb@example.com\n.@"
    assert evaluate_column_function(spark, forms.parse_recipients, [text, "a@b"]) == [
        ["b@example.com", "B@example.com", ".@"],
        [],
    ]


def test_extracts_base_domain_from_url(spark):
    cases = {
        "https://A.b.Example.com:8080/x y": "example.com",
        "http://localhost/": "localhost",
        "ftp://guest@a@shop.example.co.uk?q=b@c.test": "co.uk",
        "http://192.0.2.7": "2.7",
        "file:///report.csv": None,
        "not a url": None,
    }
    assert evaluate_column_function(
        spark, lambda url: urls.base_domain(urls.url_host(url)), cases
    ) == [*cases.values()]
