import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from playmart.folders import Folder
from playmart.session import build_session, overridden
from playmart.sources.application import SOURCE_SCHEMAS
from playmart.warehouse.layout import Warehouse
from tests.awkward_sources import EdgeCaseSources
from tests.builders import write_sources


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("playmart-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "table")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def source_dirs(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    """Return source directories by name: a realistic sample, edge cases and empty tables."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_sources(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseSources(seed=1).tables()
        ),
        "empty": write_sources(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SOURCE_SCHEMAS, ())
        ),
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:

        def apply_overrides(overrides: dict[str, str]) -> None:
            for key, value in overrides.items():
                stack.enter_context(overridden(spark, key, value))

        yield apply_overrides


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic query plans for large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
