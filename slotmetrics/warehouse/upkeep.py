"""Build reports from the fact table and archive its old partitions."""

from datetime import date
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slotmetrics.functions.totals import total
from slotmetrics.labels import Labels
from slotmetrics.operators.facts import report_start_date, cast_metrics
from slotmetrics.operators.publishers import PublisherRules
from slotmetrics.operators.report import build_full_report, subtotal_rows, summary_rows
from slotmetrics.operators.subtotals import add_sums, compute_partial_sums
from slotmetrics.schemas import FACT_COLUMNS
from slotmetrics.sources.exports import export_report
from slotmetrics.sources.storage import materialize
from slotmetrics.sources.tables import NULL_PARTITION
from slotmetrics.warehouse.commits import Commit
from slotmetrics.warehouse.layout import Warehouse


class Report(NamedTuple):
    """The detail and summary outputs of the daily report."""

    detail: DataFrame
    summary: DataFrame


def read_trailing_days(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Read the facts in the report window for ``as_of``. Older partitions are pruned."""
    start_day = report_start_date(as_of).isoformat()
    return warehouse.facts.read(
        day for day in _list_day_partitions(warehouse) if day >= start_day
    )


def publish_report(
    warehouse: Warehouse, rules: PublisherRules, as_of: date, labels: Labels = None
) -> Report:
    """Build both report outputs from the stored facts, publish them as the current export, and return them."""
    facts_df = read_trailing_days(warehouse, as_of)
    subtotals_df = materialize(subtotal_rows(facts_df, rules, labels))
    report = Report(
        build_full_report(facts_df, rules, subtotals_df), summary_rows(subtotals_df)
    )
    export_report(warehouse.path("report"), report.detail, report.summary, labels)
    return report


def resolve_sql_name(warehouse: Warehouse, name: str | None = None) -> str:
    """Return the fact table's SQL name: ``name`` if given, else a registered name, else one based on its location."""
    default_name = f"facts_{sha256(warehouse.location.encode()).hexdigest()[:16]}"
    return name or min(warehouse.facts.sql_names(), default=default_name)


def register_facts_in_catalog(
    warehouse: Warehouse, name: str | None = None
) -> DataFrame:
    """Register the live facts in the Spark catalog and read them by that name. Later commits keep the entry current."""
    name = resolve_sql_name(warehouse, name)
    warehouse.facts.add_sql_name(name)
    return warehouse.spark.table(name).select(*FACT_COLUMNS, "day")


def refresh_daily_summary(warehouse: Warehouse, rules: PublisherRules) -> None:
    """Incrementally refresh the stored subtotals of the live facts, rewriting only the days that changed.

    Loads write their retracted and inserted rows to a change log. These deltas are applied to the untruncated sums
    without reading any facts. Days changed in any other way, such as by a restore or deduplication, are recomputed,
    as are all days when the rules change. The summary records which fact table version it reflects, so it catches
    up after an interruption.
    """
    summary_table = warehouse.summary
    change_log = warehouse.fact_changes
    summary_version = summary_table.version()
    facts_version = warehouse.facts.version()
    metadata = {"facts_version": facts_version.number, "rules": rules.digest()}
    if summary_version.marks == metadata:
        return
    change_log_version = change_log.version_with(facts_version)
    if summary_version.marks.get("rules") == metadata["rules"]:
        pending_commits = range(
            summary_version.marks["facts_version"] + 1, facts_version.number + 1
        )
        logged_commits = [
            number
            for number in pending_commits
            if str(number) in change_log_version.folders
        ]
        unlogged_changes = (
            warehouse.facts.changed_since(number - 1, number)
            for number in pending_commits
            if number not in logged_commits
        )
        stale_days = set().union(*unlogged_changes)
    else:
        logged_commits, stale_days = [], {
            *facts_version.partitions,
            *summary_version.partitions,
        }

    live_days = set(facts_version.partitions) - {NULL_PARTITION}
    delta_days = []
    sums_df = compute_partial_sums(
        warehouse.facts.read(stale_days & live_days, facts_version), rules
    )
    if logged_commits:
        changes_df = change_log.read(
            map(str, logged_commits), change_log_version
        ).filter(summary_table.lies_in(live_days - stale_days))
        deltas_df = materialize(compute_partial_sums(changes_df, rules))
        sums_df = sums_df.union(deltas_df)
        delta_days = summary_table.partitions_of(deltas_df)
    summary_table.replace(
        summary_version,
        stale_days.union(delta_days),
        add_sums(summary_table.read(delta_days, summary_version), sums_df),
        **metadata,
    )


def archive_days(warehouse: Warehouse, as_of: date) -> None:
    """Move days before the report window for ``as_of``, along with undated facts, out of the live fact table.

    The move is a single atomic commit, so a fact is never in both tables or in neither.
    """
    start_day = report_start_date(as_of).isoformat()
    with Commit(warehouse) as commit:
        days = set(commit.base.partitions)
        expired_days = {day for day in days - {NULL_PARTITION} if day < start_day}
        for target_table, days_to_move in (warehouse.archived_facts, expired_days), (
            warehouse.undated_facts,
            days & {NULL_PARTITION},
        ):
            if days_to_move:
                commit.replace_pinned(
                    target_table, [], scanned=commit.live_facts(days_to_move)
                )
                commit.replace_live(days_to_move, None)


def read_full_history(warehouse: Warehouse) -> DataFrame:
    """Read all facts from one snapshot, each labeled with a ``destination``: ``live``, ``archive`` or ``quarantine``."""
    version = warehouse.facts.version()
    retired_dfs = (
        table.read(version=table.version_with(version))
        for table in warehouse.retired_facts
    )
    named_dfs = zip(
        ("live", "archive", "quarantine"),
        (warehouse.facts.read(version=version), *retired_dfs),
    )
    labeled_dfs = (
        df.select(lit(name).alias("destination"), *FACT_COLUMNS)
        for name, df in named_dfs
    )
    return reduce(DataFrame.union, labeled_dfs)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the fact count, ID range and revenue per ``ds`` for the live, archive and quarantine destinations."""
    return (
        cast_metrics(read_full_history(warehouse))
        .groupBy("destination", "ds")
        .agg(
            count("*").alias("fact_count"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("highest_id"),
            total(col("revenue")).alias("revenue"),
        )
    )


def _list_day_partitions(warehouse: Warehouse) -> list[str]:
    return [day for day in warehouse.facts.partitions() if day != NULL_PARTITION]
