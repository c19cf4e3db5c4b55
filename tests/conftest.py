from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mastline.runtime import build_session, session_settings
from mastline.sources.store import Store
from tests.rough_data import generate_dirty_tables
from tests.support import STRESS_CONFIG, write_tables

# Without its native library, Hadoop spawns a process for every file it writes, and the tests write many files.
FAST_JVM_OPTIONS = "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_JVM_OPTIONS}",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )


@pytest.fixture
def strained(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[SparkSession]:
    # Reduce the block count so that each block contains several rows.
    monkeypatch.setattr("mastline.primitives.timeline.BLOCKS_PER_CORE", 2)
    with session_settings(spark, STRESS_CONFIG):
        yield spark


@pytest.fixture(params=["spark", "strained"])
def either_way(request: pytest.FixtureRequest) -> SparkSession:
    """Return the Spark session, parametrized over the default and stress configurations."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession) -> Store:
    return Store.open(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
