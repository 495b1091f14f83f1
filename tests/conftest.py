"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rarelab.runtime import build_session, session_settings
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rarelab-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def usual_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        tiny_dir, tmp_path_factory.mktemp("odd"), datasets.with_odd_rows
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda name, table: []
    )


@pytest.fixture(scope="session")
def one_class_dir(tiny_dir, tmp_path_factory) -> str:
    return datasets.derive_dataset(
        tiny_dir, tmp_path_factory.mktemp("one-class"), datasets.without_positives
    )


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory named by the test parameter. Disable broadcast joins for the ``odd`` dataset."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
