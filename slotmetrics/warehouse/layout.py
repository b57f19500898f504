"""Table definitions and directory layout of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from slotmetrics.schemas import FACT_VALUES_SCHEMA, FACTS_SCHEMA, INPUT_TABLES, METRICS
from slotmetrics.sources.storage import new_scratch_path
from slotmetrics.sources.tables import PinnedTable, VersionedTable, TableVersion

ACCOUNT_BUCKETS = 31
# Roughly one Parquet file of typical size.
FACTS_PER_BUCKET = 2_000_000

_PROVENANCE_SCHEMA = "source string, account_id bigint, run_id bigint, started timestamp_ntz, slot_pos int, item_pos int"
_TOTALS_SCHEMA = "requests bigint, rate string, impressions bigint, clicks bigint, revenue decimal(38,6)"

# The provenance columns identify the response item that last updated a fact; they are null for facts from elsewhere.
# If both response sources supplied values, the superseded values are kept in the `rival` column.
_STORED_FACTS_SCHEMA = f"{FACTS_SCHEMA}, {_PROVENANCE_SCHEMA}, rival struct<{FACT_VALUES_SCHEMA}, {_PROVENANCE_SCHEMA}>, day date"
_QUARANTINE_SCHEMA = f"{_PROVENANCE_SCHEMA}, landed_at timestamp_ntz, request_day date, requested_pid string, reason string, content string"
_RUNS_SCHEMA = (
    "run_id bigint, account_id bigint, execution_time string, response_count bigint, status string, "
    "source string, started timestamp_ntz, finished timestamp_ntz, first_pos int, "
    "failure struct<slot_pos: int, error: string>, answered array<struct<word: int, bits: bigint>>"
)
_LEDGER_SCHEMA = "source string, run_id bigint, word int, bits bigint, run_date date"
_FACT_CHANGES_SCHEMA = f"day date, pid string, {FACT_VALUES_SCHEMA}, is_retracted boolean, facts_version int"
_REJECTED_LINES_SCHEMA = "dump_id bigint, line_no int, reason string, line_text string"
_SUMMARY_SCHEMA = f"day date, publisher string, slot_count bigint, {_TOTALS_SCHEMA}"
_RUNNING_SUMMARY_SCHEMA = (
    f"day date, publisher string, fact_count bigint, {_TOTALS_SCHEMA}, rate_count bigint, "
    + ", ".join(f"{metric}_sum decimal(38,6)" for metric in METRICS)
)
_OUTCOMES_SCHEMA = "run_id bigint, slot_pos int, hour_start timestamp_ntz, status string, item_count int, is_late boolean"
_HEALTH_SCHEMA = "hour_start timestamp_ntz, status string, response_count bigint, item_count bigint, late_count bigint"
_SESSIONS_SCHEMA = "account_id bigint, first_started timestamp_ntz, last_started timestamp_ntz, run_count bigint, failed_count bigint"
_LOGIN_STATUS_SCHEMA = "needs_login boolean, last_run_id bigint, last_refused timestamp_ntz, last_served timestamp_ntz"
_RUN_BOARDS_SCHEMA = "total_runs bigint, board array<struct<seq: bigint, started: timestamp_ntz, status: string>>"
_SETTINGS_SCHEMA = "slot_text string, days_back int, recipients string"


class Warehouse:
    """All tables written by the jobs, under one root directory. Defaults to a new scratch directory.

    When the fact table is created or deduplicated, each day partition is split into ``buckets`` by slot. By default
    the bucket count is derived from the largest partition, so a small table has a single bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError("a day needs at least one bucket")
        self.spark, self.buckets = spark, buckets
        self.location = (location or new_scratch_path(spark)).rstrip("/")

        # The fact table and the tables committed atomically with it.
        self.facts = VersionedTable(
            spark,
            self.path("facts"),
            _STORED_FACTS_SCHEMA,
            "day",
            bucket_by="pid",
            sort_by=("pid",),
        )
        self.archived_facts = self._pinned_table(
            "archived_facts", _STORED_FACTS_SCHEMA, "day", bucket_by="pid"
        )
        self.undated_facts = self._pinned_table(
            "undated_facts", _STORED_FACTS_SCHEMA, "day", bucket_by="pid"
        )
        self.retired_facts = self.archived_facts, self.undated_facts
        self.ledger = self._pinned_table("ledger", _LEDGER_SCHEMA, "run_date")
        self.fact_changes = self._pinned_table(
            "fact_changes", _FACT_CHANGES_SCHEMA, "facts_version"
        )

        self.runs = self._run_date_table("runs", _RUNS_SCHEMA)

        # Rejected input records.
        self.quarantine = self._run_date_table("quarantine", _QUARANTINE_SCHEMA)
        self.rejected_lines = self.table("rejected_lines", _REJECTED_LINES_SCHEMA)
        self.refused_posts = self.table(
            "refused_posts", f"{INPUT_TABLES['setting_posts']}, reason string"
        )

        # Subtotals.
        self.summary = self._subtotal_table("summary")
        self.running_summary = self._subtotal_table("running_summary")
        self.account_reports = self._account_table("account_reports", _SUMMARY_SCHEMA)
        self.attachments = self._account_table("attachments", _SUMMARY_SCHEMA)

        # Monitoring stream state. An account's batch_id is the micro-batch that last updated it.
        self.response_outcomes = self._run_date_table(
            "response_outcomes", f"{_OUTCOMES_SCHEMA}, batch_id bigint"
        )
        self.response_health = self._run_date_table("response_health", _HEALTH_SCHEMA)
        self.run_sessions = self._run_date_table("run_sessions", _SESSIONS_SCHEMA)
        self.run_boards = self._account_table(
            "run_boards", f"{_RUN_BOARDS_SCHEMA}, batch_id bigint"
        )
        self.login_state = self._account_table(
            "login_state", f"{_LOGIN_STATUS_SCHEMA}, batch_id bigint"
        )
        self.settings = self._account_table(
            "settings", f"{_SETTINGS_SCHEMA}, batch_id bigint"
        )

    def path(self, *segments: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join((self.location, *segments))

    def require_facts(self) -> TableVersion:
        """Return the latest fact table version. Raise if there is none, so a mistyped location is not read as empty."""
        if not (version := self.facts.version()).number:
            raise ValueError(f"{self.location} has no fact table")
        return version

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return a handle to a warehouse table, which need not exist yet."""
        return VersionedTable(self.spark, self.path(name), schema, partition_by)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        is_scanned: bool = False,
    ) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back. For ``is_scanned``, see ``VersionedTable.draft``."""
        table = self.table(
            name,
            ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
            partition_by,
        )
        draft_inputs = (None, df) if is_scanned else (df, None)
        table.publish(
            table.draft(TableVersion(table.version().number), [], *draft_inputs)
        )
        return table.read()

    def _pinned_table(
        self, name: str, schema: str, partition_by: str, bucket_by: str | None = None
    ) -> PinnedTable:
        layout = partition_by, bucket_by, (bucket_by,) if bucket_by else ()
        return PinnedTable(
            self.spark, self.path(name), schema, *layout, owner=self.facts, mark=name
        )

    def _subtotal_table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.path(name),
            _RUNNING_SUMMARY_SCHEMA,
            "day",
            has_small_partitions=True,
        )

    def _run_date_table(self, name: str, schema: str) -> VersionedTable:
        return self.table(name, f"{schema}, run_date date", "run_date")

    def _account_table(self, name: str, schema: str) -> VersionedTable:
        """Return a table bucketed and sorted by account. Apply :func:`with_account_bucket` to rows before writing."""
        full_schema = f"account_id bigint, {schema}, bucket int"
        return VersionedTable(
            self.spark,
            self.path(name),
            full_schema,
            partition_by="bucket",
            sort_by=("account_id",),
        )


def with_account_bucket(df: DataFrame) -> DataFrame:
    """Add the ``bucket`` partition column used by account tables."""
    return df.withColumn("bucket", pmod("account_id", lit(ACCOUNT_BUCKETS)).cast("int"))


def read_account(table: VersionedTable, account_id: int) -> DataFrame:
    """Read one account's rows from an account table. Only its bucket is scanned, pruned further by file statistics."""
    return (
        table.read([str(account_id % ACCOUNT_BUCKETS)])
        .filter(col("account_id") == account_id)
        .drop("bucket")
    )
