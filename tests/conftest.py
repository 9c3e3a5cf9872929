from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tallyhouse.session import build_session
from tallyhouse.sources.output import OutputFolder
from tests.support import InputFolder

settings.register_profile(
    "spark", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(tmp_path) -> InputFolder:
    return InputFolder(tmp_path / "input")


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))
