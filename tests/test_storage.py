"""Tests for stored tables, scratch space, text backups and the database copy."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error
from slotmetrics.sources import storage
from slotmetrics.sources.tables import NULL_PARTITION
from tests.awkward import NAMES
from tests.builders import make_fact, make_df
from tests.comparing import collect_rows

SCHEMA = "key int, value string, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
EDGE_CASE_NAMES = [*NAMES, "\\", "''", "\\'", "\0\u2028\x85", "'), (1);"]
EDGE_CASE_FACTS = [
    make_fact(fact_id, name=name) for fact_id, name in enumerate(EDGE_CASE_NAMES)
]
INSERT_PREFIX = (
    "INSERT INTO `slot_facts` (`id`, `ds`, `pid`, `slot_name`, `requests`, `rate`, `impressions`, `clicks`, "
    "`revenue`, `create_time`) VALUES ("
)


@pytest.fixture
def table(spark, warehouse):
    example_table = warehouse.table("example", SCHEMA, "day")
    example_table.overwrite(
        make_df(
            spark, [(1, "a", MONDAY), (2, "b", TUESDAY), (None, "c", None)], SCHEMA
        ),
        mark=1,
    )
    return example_table


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR_CONF: checkpoint_dir}
    )


def test_upsert_preserves_other_partitions_and_existing_snapshots(spark, table):
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, [(1, "new", MONDAY), (3, "d", MONDAY)], SCHEMA), ["key"]
    )
    assert collect_rows(table.read(), "key", "value") == [
        (None, "c"),
        (1, "new"),
        (2, "b"),
        (3, "d"),
    ]
    assert collect_rows(snapshot_df, "key", "value") == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
    ]
    assert table.changed_since(1) == ["2025-03-03"]
    assert [Path(directory).name for directory in table.unused_folders()] == [
        "day=2025-03-03"
    ]
    assert table.version().marks == {"mark": 1}


def test_append_new_skips_existing_keys_including_null(spark, table):
    table.append_new(
        make_df(spark, [(None, "again", None), (4, "e", None)], SCHEMA), ["key"]
    )
    assert collect_rows(table.read([NULL_PARTITION]), "key", "value") == [
        (None, "c"),
        (4, "e"),
    ]


def test_compaction_merges_appended_files_and_preserves_rows(spark, table):
    table.append_new(make_df(spark, [(4, "e", MONDAY)], SCHEMA), ["key"])
    rows_before = collect_rows(table.read())
    table.compact()
    assert collect_rows(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3
    assert table.changed_since(2) == ["2025-03-03"]


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_rows(table.read())
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            table.read().withColumn("value", raise_error("broken").cast("string"))
        )
    assert collect_rows(table.read()) == rows_before


def test_write_based_on_stale_version_is_rejected(spark, table):
    stale_version = table.version()
    table.append_new(make_df(spark, [(4, "e", MONDAY)], SCHEMA), ["key"])
    with pytest.raises(FileExistsError):
        table.replace(stale_version, ["2025-03-03"], rows=None)
    assert table.read().count() == 4


def test_catalog_table_tracks_latest_version_without_deleting_files(
    spark, table, warehouse
):
    snapshot_df = table.read()
    table.add_sql_name("example")
    assert collect_rows(spark.table("example"), "key", "value", "day") == collect_rows(
        snapshot_df
    )
    table.overwrite(make_df(spark, [(9, "z", MONDAY)], SCHEMA))
    assert collect_rows(spark.sql("SELECT key, day FROM example")) == [(9, MONDAY)]
    assert snapshot_df.count() == 3
    with pytest.raises(ValueError, match="exists"):
        warehouse.facts.add_sql_name("example")
