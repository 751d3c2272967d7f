"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from wardline.session import build_session
from wardline.sources.schemas import TABLE_SCHEMAS
from wardline.sources.store import Commit

# The tests run thousands of tiny queries, for which the optimizing JIT compiler costs more than it saves.
SHORT_QUERY_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repository so that Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(work_dir), pytest.MonkeyPatch.context() as patch:
        patch.setenv("SPARK_SUBMIT_OPTS", SHORT_QUERY_JVM_OPTIONS)
        session = build_session("local[4]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return a directory of realistic tables with a few thousand rows."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    """Return a directory of tables ten times the size of ``sample_data``, for testing models and estimates."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, extreme values, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def stopping_after(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that injects and expects a failure after the given table is written, before commit."""
    original_write = Commit.write

    @contextlib.contextmanager
    def inject_failure(table: str) -> Iterator[None]:
        def write_then_fail(commit, name, *args, **kwargs):
            result = original_write(commit, name, *args, **kwargs)
            if name == table:
                raise InterruptedError("simulated stop")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Commit, "write", write_then_fail)
            yield

    return inject_failure
