import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def pseudonym_key(monkeypatch):
    # Dummy key, used only in tests.
    monkeypatch.setenv("SLOTMETRICS_PSEUDONYM_KEY", "key for tests")


@pytest.fixture(scope="session")
def sample(medium_data):
    """Return a function that loads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
