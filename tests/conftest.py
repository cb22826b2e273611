import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run many tiny queries, so query construction and codegen dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # Results must not depend on daylight saving time or Arrow batch boundaries.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> str:
    """Sample tables with enough images to train the classifier."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(tables_root) -> str:
    """Sample tables with over 10,000 training images."""
    return str(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables with nulls, duplicates, ties, extreme IDs and hot keys."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables, except for the saved classifier parameters."""
    tables = made_up.awkward_tables()
    empty_tables = {
        name: rows if name == "classifier_params" else []
        for name, rows in tables.items()
    }
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
