import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimtally.session import SETTINGS
from claimtally.sources.folders import Folder
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    test_settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # Some tests read row counts from the event log. Simple explain mode keeps query plans from bloating it.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS | test_settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "stored"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())
