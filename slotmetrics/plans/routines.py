"""Multi-step workflows whose jobs share state only through the warehouse. Rerun a workflow if it is interrupted."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slotmetrics.defaults import LOAD_DATE
from slotmetrics.functions.bodies import FieldMapping
from slotmetrics.operators.backups import statement_totals
from slotmetrics.operators.facts import totals_by_date
from slotmetrics.plans import ingest, maintenance, steps, streams
from slotmetrics.schemas import FACT_KEY, METRICS
from slotmetrics.sources.storage import materialize, new_scratch_path
from slotmetrics.sources.upstream import Upstream
from slotmetrics.warehouse.layout import Warehouse
from slotmetrics.warehouse.upkeep import resolve_sql_name


def fetch_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    upstream: Upstream | None = None,
    fields: FieldMapping = None,
    sql_table: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the daily schedule: fetch the default slot lists, load the responses, and return the detail report."""
    warehouse = warehouse or new_scratch_path(spark)
    ingest.daily_fetch(
        spark, data_dir, as_of=as_of, upstream=upstream, warehouse=warehouse
    )
    steps.load_fetched(
        spark,
        data_dir,
        as_of=as_of,
        fields=fields,
        sql_table=sql_table,
        warehouse=warehouse,
    )
    return steps.stored_report(spark, data_dir, as_of=as_of, warehouse=warehouse)


def recover_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_table: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the fact table from the backup, later writes and landed responses, then publish it as a SQL view."""
    warehouse = warehouse or new_scratch_path(spark)
    maintenance.restore_dump(spark, data_dir, warehouse=warehouse)
    steps.replay_journal(spark, data_dir, warehouse=warehouse)
    ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse)
    return steps.publish_facts(spark, sql_table=sql_table, warehouse=warehouse)


def warehouse_run_board(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    files_per_batch: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the daily cycle and the streaming ingest, then return each account's last ten runs across both."""
    warehouse = warehouse or new_scratch_path(spark)
    ingest.daily_cycle(spark, data_dir, as_of=as_of, warehouse=warehouse)
    streams.stream_ingest_upsert(
        spark, data_dir, files_per_batch=files_per_batch, warehouse=warehouse
    )
    return steps.stored_run_board(spark, warehouse=warehouse)


def fact_provenance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the daily cycle and load the landed responses, then trace each fact to its source response."""
    warehouse = warehouse or new_scratch_path(spark)
    ingest.daily_cycle(spark, data_dir, as_of=as_of, warehouse=warehouse)
    ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse)
    return steps.stored_origins(spark, warehouse=warehouse)


def replay_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the landed responses, reprocess the repairable quarantined items, and return each item's outcome."""
    warehouse = warehouse or new_scratch_path(spark)
    ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse)
    return steps.retry_quarantine(spark, data_dir, warehouse=warehouse)


def live_sql_table(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    sql_table: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Register the fact table's view once, then append, upsert, replay and archive, querying it after each stage.

    The later stages neither receive the view name nor refresh it explicitly. The result has one row per stage
    and stored date, with its counts and totals.
    """
    store = Warehouse(spark, warehouse)
    view_name = resolve_sql_name(store, sql_table)

    def create_table_and_view(
        spark: SparkSession, data_dir: str, warehouse: str
    ) -> None:
        steps.create_facts(spark, data_dir, warehouse=warehouse)
        steps.publish_facts(spark, sql_table=view_name, warehouse=warehouse)

    stages = {
        "start": create_table_and_view,
        "append": ingest.daily_ingest_append,
        "upsert": ingest.daily_ingest_upsert,
        "replay": steps.retry_quarantine,
        "archive": partial(maintenance.archive_old_days, as_of=as_of),
    }
    stage_totals = []
    for stage, job in stages.items():
        job(spark, data_dir, warehouse=store.location)
        stage_totals.append(
            materialize(
                totals_by_date(spark.table(view_name)).select(
                    lit(stage).alias("stage"), "*"
                )
            )
        )
    return reduce(DataFrame.union, stage_totals)


def nightly_upkeep(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append landed responses, back up the live facts as text, deduplicate them, and rebuild the typed analytics table.

    Returns each day and slot as stored in both tables, with its statement count and revenue from the backup.
    """
    warehouse = warehouse or new_scratch_path(spark)
    ingest.daily_ingest_append(spark, data_dir, warehouse=warehouse)
    backup_df = maintenance.export_dump(
        spark, data_dir, stored=True, warehouse=warehouse
    )
    deduped_df = steps.fold_stored_facts(spark, warehouse=warehouse).select(
        "id", *FACT_KEY, "create_time"
    )
    typed_df = maintenance.typed_facts(
        spark, data_dir, stored=True, warehouse=warehouse
    )
    # The typed rows are the widest, so join them last to shuffle them only once.
    joined_df = deduped_df.join(
        statement_totals(backup_df), list(FACT_KEY), "left"
    ).join(typed_df.drop("pid"), "id")
    return joined_df.select(
        *deduped_df.columns,
        "day",
        "publisher",
        *METRICS,
        "backup_rows",
        "backup_revenue",
    )


def retention_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAD_DATE,
    count: int = 2,
    warehouse: str | None = None,
) -> DataFrame:
    """Archive old days, then load and archive ``count`` times. Returns the full history by destination.

    Late-arriving responses update archived facts in place, so each day and slot is stored only once. An iteration
    with no new responses is a no-op.
    """
    warehouse = warehouse or new_scratch_path(spark)
    steps.create_facts(spark, data_dir, folded=True, warehouse=warehouse)
    maintenance.archive_old_days(spark, data_dir, as_of=as_of, warehouse=warehouse)
    for _ in range(count):
        ingest.daily_ingest_upsert(spark, data_dir, warehouse=warehouse)
        maintenance.archive_old_days(spark, data_dir, as_of=as_of, warehouse=warehouse)
    return steps.stored_history(spark, warehouse=warehouse)
