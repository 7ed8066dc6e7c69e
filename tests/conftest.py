from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from stemline.runtime.session import build_session
from stemline.sinks.store import Store
from tests.support.awkward_data import write_edge_case_data
from tests.support.compare import WriteLog, get_executed_plan
from tests.support.expected import Expected

pytest.register_assert_rewrite("tests.support.tolerances")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override ``spark.sql.*`` settings for one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(
                f"spark.sql.{name}", spark.conf.get(f"spark.sql.{name}")
            )
            spark.conf.set(f"spark.sql.{name}", value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    configure(
        {"autoBroadcastJoinThreshold": -1, "adaptive.coalescePartitions.enabled": False}
    )


@pytest.fixture
def writes(configure, monkeypatch) -> WriteLog:
    """Record every Parquet write made by the test, including intermediate tables."""
    configure({"maxMetadataStringLength": 10_000})
    log = WriteLog()
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        log.plans.append(get_executed_plan(writer._df))
        log.frames.append(writer._df)
        original_parquet(writer, path)
        log.paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return log


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Expected:
    return Expected(write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=2))


@pytest.fixture(scope="session")
def sample() -> Expected:
    return Expected(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
