"""Snapshot reads and atomic commits across a warehouse's fact tables.

Facts are stored in three tables: live days, archived days, and retired facts without a day. A load may modify all
three, and must record its responses in the ledger atomically with them. The other tables are therefore pinned to the
live table: a commit first stages their new files, then publishes everything with one new version of the live table.
"""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from slotmetrics.schemas import FACT_KEY
from slotmetrics.sources.tables import (
    Mark,
    PinnedTable,
    TableVersion,
    partition_of,
    null_safe_anti_join,
)
from slotmetrics.warehouse.layout import Warehouse


class Snapshot:
    """A consistent view of the facts as of the latest commit, isolated from later commits."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.base = warehouse.facts.version()
        self._retired = {
            table: table.version_with(self.base) for table in warehouse.retired_facts
        }

    @property
    def last_id(self) -> int:
        """The highest ID ever assigned to a fact."""
        return self.base.marks.get("last_id", 0)

    @property
    def unfolded_days(self) -> list[str]:
        """The days not yet deduplicated, on which a slot may have multiple facts."""
        return self.base.marks.get("unfolded_days", [])

    @property
    def retired_days(self) -> set[str]:
        """The days that have been moved out of the live table."""
        return {day for version in self._retired.values() for day in version.partitions}

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the day partitions, or their buckets, that ``df`` maps to. Requires ``day`` and ``pid`` columns."""
        return self.warehouse.facts.partitions_of(df, self.base.buckets)

    def live_facts(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the live facts in ``parts`` (default: all), excluding retired facts that a restore reintroduced."""
        facts_df = self.warehouse.facts.read(parts, self.base)
        for table, version in self._retired.items():
            if overlapping_days := set(version.partitions) & set(self.base.partitions):
                facts_df = null_safe_anti_join(
                    facts_df, table.read(overlapping_days, version), ["id", *FACT_KEY]
                )
        return facts_df

    def all_facts(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read both live and retired facts in ``parts`` (default: all)."""
        facts_df = self.live_facts(parts)
        for table, version in self._retired.items():
            if version.folders_of(parts):
                facts_df = facts_df.union(table.read(parts, version))
        return facts_df


class Commit(Snapshot):
    """A transaction on a snapshot, committed when its ``with`` block exits without an exception."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._live = self.base
        self._pinned: dict[PinnedTable, TableVersion] = {}
        self._threads = ThreadPoolExecutor()
        self._side_steps: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._threads.shutdown()
        if exc_type is None:
            for future in self._side_steps:
                future.result()
            self._publish()

    def meanwhile(self, func: Callable[..., object], *args: object) -> None:
        """Run ``func`` in a background thread, since one small write cannot saturate a cluster.

        The commit waits for it and fails if it raises.
        """
        self._side_steps.append(
            self._threads.submit(
                inheritable_thread_target(self.warehouse.spark)(func), *args
            )
        )

    def replace_facts(
        self, parts: Collection[str], df: DataFrame, scanned: DataFrame | None = None
    ) -> None:
        """Overwrite ``parts`` with ``df`` and ``scanned``, whose rows must belong to them. Retired days stay retired."""
        self._write_facts(parts, set(map(partition_of, parts)), df, scanned)

    def add_facts(self, scanned: DataFrame) -> None:
        """Append rows that are cheap to re-read, without deduplicating against existing keys."""
        if days := set(self.warehouse.facts.partitions_of(scanned)):
            self._write_facts([], days, None, scanned)
            self.mark(unfolded_days=sorted(days.union(self.unfolded_days)))

    def replace_live(
        self,
        parts: Collection[str],
        df: DataFrame | None = None,
        scanned: DataFrame | None = None,
    ) -> TableVersion:
        """Drop ``parts`` from the live table and add rows to it, even for retired days. Return the staged version."""
        self._live = self.warehouse.facts.draft(self._live, parts, df, scanned)
        return self._live

    def replace_pinned(
        self,
        table: PinnedTable,
        parts: Collection[str],
        df: DataFrame | None = None,
        scanned: DataFrame | None = None,
    ) -> None:
        """Drop ``parts`` from a pinned table and add rows to it."""
        before = self._pinned.get(table) or table.version_with(self.base)
        after = table.draft(
            before,
            parts,
            df,
            scanned,
            buckets=self._live.buckets if table.bucket_by else 1,
        )
        if after.folders != before.folders:
            self._pinned[table] = after

    def log_changes(self, retracted: DataFrame, added: DataFrame) -> None:
        """Write this commit's retracted and added rows to the change log, and prune entries the summary has applied."""
        change_log = self.warehouse.fact_changes
        applied_version = self.warehouse.summary.version().marks.get("facts_version", 0)
        applied_parts = [
            part
            for part in change_log.version_with(self.base).folders
            if int(part) <= applied_version
        ]
        retracted_df = retracted.withColumn("is_retracted", lit(True))
        added_df = added.withColumn("is_retracted", lit(False))
        changes_df = retracted_df.unionByName(added_df, allowMissingColumns=True)
        self.replace_pinned(
            change_log,
            applied_parts,
            changes_df.withColumn("facts_version", lit(self.base.number + 1)),
        )

    def mark(self, **marks: Mark) -> None:
        """Set metadata to be committed with the facts."""
        self._live = replace(self._live, marks=self._live.marks | marks)

    def _publish(self) -> None:
        """Publish all staged changes. If there are none, only refresh catalog views left stale by an interrupted run."""
        for table, version in self._pinned.items():
            self.mark(**table.prepare(version))
        if self._live == self.base:
            self.warehouse.facts.update_sql_names()
        else:
            self.warehouse.facts.publish(self._live)

    def _write_facts(
        self, dropped_parts: Collection[str], days: set[str], *dfs: DataFrame | None
    ) -> None:
        def filter_dfs(condition: Column) -> list[DataFrame | None]:
            return [None if df is None else df.filter(condition) for df in dfs]

        for table, version in self._retired.items():
            if retired_days := days.intersection(version.partitions):
                is_retired = table.lies_in(retired_days)
                self.replace_pinned(table, dropped_parts, *filter_dfs(is_retired))
                days = days - retired_days
                dfs = filter_dfs(~is_retired) if days else ()
        self.replace_live(dropped_parts, *dfs)
