import os
from collections import defaultdict
from contextlib import contextmanager

import pytest

from slotmetrics.session import build_session
from slotmetrics.sources import storage
from slotmetrics.sources.tables import VersionedTable
from slotmetrics.warehouse.layout import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config and restore it after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path):
    """Return a function that appends rows to the test's input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def opened(monkeypatch):
    """Record the partition directories read from each versioned table, keyed by table name."""
    partitions_read = defaultdict(set)
    original_read = VersionedTable.read

    def read_spy(table, parts=None, version=None):
        parts = None if parts is None else list(parts)
        partition_dirs = (version or table.version()).folders_of(parts)
        partitions_read[os.path.basename(table.location)].update(
            path.split("/", 2)[-1] for path in partition_dirs
        )
        return original_read(table, parts, version)

    monkeypatch.setattr(VersionedTable, "read", read_spy)
    return partitions_read


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a job just before (or ``after``) it commits the given table version."""

    @contextmanager
    def inject_failure(table, number=1, after=False):
        create_text = storage.create_text

        def create_or_fail(spark, location, text):
            is_target_version = location.endswith(
                f"/{table}/versions/{number:010d}.json"
            )
            if after or not is_target_version:
                create_text(spark, location, text)
            if is_target_version:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(storage, "create_text", create_or_fail)
            yield

    return inject_failure
