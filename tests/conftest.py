import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from tests.sample_data import awkward_tables, empty_tables, write_parquet
from vouchline.session import start_session
from vouchline.sources.tables import BatchTable


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone with daylight saving time; results must not depend on that time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_parquet(awkward_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_parquet(empty_tables(), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_tables_were_large(monkeypatch):
    """Force jobs to filter their stored tables by each batch's keys, as they do at scale."""
    monkeypatch.setattr("vouchline.sources.tables.MIN_NARROWED_BYTES", 0)


@contextmanager
def _inject_append_failure(table: str, batch: int, written: bool):
    original_append = BatchTable.append

    def failing_append(self, batch_no, df):
        should_fail = self.path.endswith(f"/{table}") and batch_no == batch
        if written or not should_fail:
            original_append(self, batch_no, df)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(BatchTable, "append", failing_append)
        yield


@pytest.fixture
def stop_before():
    """``with stop_before(table, batch)`` makes the enclosed job fail just before it writes that batch."""
    return partial(_inject_append_failure, written=False)


@pytest.fixture
def stop_after():
    """Like ``stop_before``, but the job fails just after the batch is written."""
    return partial(_inject_append_failure, written=True)
