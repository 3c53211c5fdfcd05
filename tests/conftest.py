"""Fixtures shared by all tests. `TEST_DATA_DIR` names the folder that holds the sample archives."""

import os
import time
from pathlib import Path

import pytest

from tapeline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the local time zone of this process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.driver.memory": "4g",
        # Enlarge the JVM code cache, since hundreds of short queries compile a lot of generated code.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archives",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
