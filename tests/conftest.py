import os

import pytest
from pyspark.sql import DataFrameWriter

from chaintally.operators import joins
from chaintally.session import build_session
from chaintally.sources.event_table import EVENTS
from chaintally.sources.store import Snapshot, Store
from tests import untidy


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.log.level": "FATAL",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    return build_session("local[*]", settings)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def untidy_dir(spark, tmp_path_factory) -> str:
    return untidy.write_tables(tmp_path_factory.mktemp("untidy"), seed=1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def event_reads(monkeypatch) -> set[str]:
    """Record the partitions read from any event table."""
    partitions_read = set()
    read_folders = Snapshot.read_folders

    def read_folders_spy(snapshot, table, folders):
        if table == EVENTS:
            partitions_read.update(folder.rpartition("/")[2] for folder in folders)
        return read_folders(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "read_folders", read_folders_spy)
    return partitions_read


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    """Record the first root path of each file scan in the physical plan of every Parquet write."""
    paths, write_parquet = [], DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                paths.append(leaf.relation().location().rootPaths().head().toString())
        return write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return paths


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths: salt joins and disable broadcasts and partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SHARD_ROWS", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
