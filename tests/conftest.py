"""Shared fixtures for the Spark session, input directories and session configuration."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from doorstep.operators.slices import MIN_SLICE_BYTES_SETTING
from doorstep.session import build_session
from tests.awkward import write_edge_case_copy

# Keep max_examples low: each example is a whole table and triggers a Spark job.
settings.register_profile(
    "spark", max_examples=5, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "doorstep-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # On tiny tables the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest dataset."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough to evaluate a model or a random sample."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset large enough to train on rare classes."""
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with extreme values, nulls and duplicates added."""
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(small_dir), target_dir)
    return str(target_dir)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf) -> None:
    """Enable detection of skewed files regardless of table size."""
    set_conf(MIN_SLICE_BYTES_SETTING, 1)
