"""Tests for the daily report layout and export."""

from datetime import date

from slotmetrics.labels import SUBTOTAL_MARKER
from slotmetrics.plans import reports
from slotmetrics.warehouse.layout import read_account
from tests.builders import RULES, make_fact
from tests.comparing import collect_rows

FACTS = [
    (1, "20250228", "s1", "alpha_feed", "999", "99.00%", "9", "9", "9.99", 0),
    (2, "20250330", "s2", "星河_feed", "5000000000", "80.25%", "100", "10", "1.5", 0),
    (3, "20250330", "s1", "alpha_feed", "200", "50.00%", "20", "2", "0.25", 0),
    (4, "20250330", "s3", "星河_splash", "300", "0.00%", "30", "3", "2.25", 0),
    (5, "20250301", "s4", "bravo_alpha", "10.6", "-5.00%", "", "x", None, 0),
    (6, "20250301", "s5", "alpha_video", "10.6", "12.5", "1e3", "4", "0.1", 0),
    (7, "20250301", "s6", None, "1", ".5%", "1", "1", "1", 0),
    (8, "20250401", "s7", "", None, "5.%", None, None, None, 0),
    (9, "20250330", "s1", "alpha_feed", "250", "60.00%", "25", "3", "0.3", 0),
]
SEPARATOR_ROW = ("separator", *[""] * 8)
EXPECTED_REPORT = [
    (
        "detail",
        "2025/03/30",
        "s2",
        "星河_feed",
        "5000000000",
        "80.25%",
        "100",
        "10",
        "1.5",
    ),
    ("detail", "2025/03/30", "s3", "星河_splash", "300", "0.00%", "30", "3", "2.25"),
    (
        "subtotal",
        "2025/03/30",
        "TOTAL",
        "星河",
        "5000000300",
        "40.12%",
        "130",
        "13",
        "3.75",
    ),
    ("detail", "2025/03/30", "s1", "alpha_feed", "200", "50.00%", "20", "2", "0.25"),
    ("detail", "2025/03/30", "s1", "alpha_feed", "250", "60.00%", "25", "3", "0.3"),
    ("subtotal", "2025/03/30", "TOTAL", "alpha", "450", "55.00%", "45", "5", "0.55"),
    SEPARATOR_ROW,
    ("detail", "2025/03/01", "s4", "bravo_alpha", "10.6", "-5.00%", "", "x", None),
    ("detail", "2025/03/01", "s5", "alpha_video", "10.6", "12.5", "1e3", "4", "0.1"),
    ("subtotal", "2025/03/01", "TOTAL", "alpha", "21", "nan%", "1000", "4", "0.10"),
    ("detail", "2025/03/01", "s6", None, "1", ".5%", "1", "1", "1"),
    ("subtotal", "2025/03/01", "TOTAL", "unknown", "1", "0.50%", "1", "1", "1.00"),
    SEPARATOR_ROW,
    ("detail", "2025/04/01", "s7", "", None, "5.%", None, None, None),
    ("subtotal", "2025/04/01", "TOTAL", "other", "0", "5.00%", "0", "0", "0.00"),
    SEPARATOR_ROW,
]


def test_detail_report_matches_expected_rows(spark, data):
    detail_df = reports.daily_report_detail(
        spark, data(slot_facts=FACTS, publisher_rules=RULES)
    )
    assert collect_rows(detail_df) == [
        (pos, *row) for pos, row in enumerate(EXPECTED_REPORT)
    ]


def test_summary_includes_slot_whose_pid_equals_subtotal_marker(spark, data):
    facts = [
        make_fact(1, pid=SUBTOTAL_MARKER, revenue="0.1"),
        make_fact(2, revenue="0.025"),
    ]
    summary_df = reports.daily_report_summary(
        spark, data(slot_facts=facts, publisher_rules=RULES)
    )
    assert collect_rows(summary_df, "requests", "revenue") == [("200", "0.12")]


def test_custom_labels_override_subtotal_marker_and_fallback_publishers(spark, data):
    labels = {"TOTAL": "Summe", "other": "sonstige", "unknown": "unbekannt"}
    summary_df = reports.daily_report_summary(
        spark, data(slot_facts=[make_fact(1), make_fact(2, name=None)]), labels=labels
    )
    assert collect_rows(summary_df, "pid", "slot_name") == [
        ("Summe", "sonstige"),
        ("Summe", "unbekannt"),
    ]


def test_column_widths_are_clamped_to_min_and_max(spark, data):
    data_dir = data(slot_facts=[make_fact(1, pid="😀" * 30, name="x" * 60)])
    widths_df = reports.report_column_widths(
        spark, data_dir, labels={"clicks": "c" * 20}
    )
    actual = {
        row[1]: row[2:] for row in collect_rows(widths_df.filter("sheet = 'detail'"))
    }
    assert [actual[name] for name in ("ds", "pid", "slot_name", "clicks")] == [
        (10, 12),
        (30, 32),
        (60, 50),
        (20, 22),
    ]


def test_read_account_scans_only_requested_account(spark, data, warehouse):
    slots = [(1, 0, "s1"), (1, 1, "s1"), (-2, 0, "s1"), (-2, 1, "s2")]
    data_dir = data(slot_facts=FACTS, publisher_rules=RULES, slots=slots)
    reports.account_reports(spark, data_dir, warehouse=warehouse.location)
    account_df = read_account(warehouse.account_reports, -2)
    assert collect_rows(account_df, "account_id", "publisher", "requests") == [
        (-2, "alpha", 250),
        (-2, "星河", 5000000000),
    ]
    assert len(account_df.inputFiles()) == 1
