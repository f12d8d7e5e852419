"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from feedloom.session import build_local_session, session_settings
from feedloom.sources import scratch
from feedloom.sources.folders import Folder
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_local_session(
        4,
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to a dataset of roughly ten thousand messages."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to a dataset large enough to evaluate a trained model."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with hot keys, ties, nulls and boundary timestamps."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so operators take the same code paths as on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice, with and without automatic broadcast joins."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[tuple[list[str], Folder]]:
    """Record the columns and folder of each scratch table written during a test."""
    written_tables = []
    original_write = scratch._write

    def write_spy(df, scope):
        scratch_df = original_write(df, scope)
        written_tables.append((scratch_df.columns, scratch._table_folders[scratch_df]))
        return scratch_df

    monkeypatch.setattr(scratch, "_write", write_spy)
    return written_tables


def _data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
