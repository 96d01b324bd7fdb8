import os
import re
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest

from spatecast.runtime import build_session
from spatecast.sinks.tables import StoredTable
from tests import awkward_network


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_generated_data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the generated tables in {scale}/.",
            pytrace=False,
        )
    return str(Path(folder) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with forty generated watersheds."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return a data directory with four generated watersheds, one with a long history."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a hand-built dataset in which each watershed covers a data quality issue or boundary condition."""
    return awkward_network.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def periods_read(monkeypatch):
    """Track, per table, which period partitions appear in the input files of ``StoredTable.read`` calls."""
    periods_by_table = defaultdict(set)
    original_read = StoredTable.read

    def spy_read(self, *args, **kwargs):
        df = original_read(self, *args, **kwargs)
        matches = (
            re.search(r"/(\w+)/\d{10}-[^/]+/\w+=([\d-]+)_", file)
            for file in df.inputFiles()
        )
        for table, period in (match.groups() for match in matches if match):
            periods_by_table[table].add(period)
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    return periods_by_table


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a crash just after, or just before, an upsert to the given table."""

    @contextmanager
    def simulate_crash(table: str, after_writing: bool = True):
        original_upsert = StoredTable.upsert

        def failing_upsert(self, *args, **kwargs):
            if after_writing or not self.path.endswith(f"/{table}"):
                original_upsert(self, *args, **kwargs)
            if self.path.endswith(f"/{table}"):
                raise RuntimeError("staged crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(StoredTable, "upsert", failing_upsert)
            yield

    return simulate_crash
