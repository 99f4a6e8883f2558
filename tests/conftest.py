"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martflow.queries.archive import Workspace
from martflow.session import build_session
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session in a non-UTC time zone with daylight saving, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    """Create an empty namespace with its own landing and checkpoint directories."""
    return Workspace.create(spark)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path of a dataset large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a small dataset with many data quality issues, skewed on one order, product and account."""
    return shop.write_data_folder(
        tmp_path_factory.mktemp("odd"), shop.generate_skewed_tables()
    )
