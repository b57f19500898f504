"""Tests for the command-line interface."""

from datetime import date

import pytest

from slotmetrics import cli
from tests.builders import RULES, make_fact
from tests.comparing import collect_rows


def test_runs_job_with_options_and_writes_output(spark, data, tmp_path):
    input_dir = data(
        slot_facts=[make_fact(1, "20240101"), make_fact(2, "20231201")],
        publisher_rules=RULES,
    )
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "daily_publisher_summary",
            input_dir,
            "--as-of",
            "2024-01-31",
            "--output",
            output_path,
        ]
    )
    assert collect_rows(spark.read.parquet(output_path), "day", "publisher") == [
        (date(2024, 1, 1), "alpha")
    ]


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_jobs())


def test_rejects_option_from_another_job():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["recent_runs", "tables", "--days-back", "3"])
