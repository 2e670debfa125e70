import os
from pathlib import Path

import pytest

from matchsieve.operators import joins
from matchsieve.operators.slices import SLICE_ROWS_SETTING
from matchsieve.session import RECOMMENDED_SETTINGS, build_session
from matchsieve.sources.warehouse import Warehouse


def get_sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Enlarge the JVM code cache: one test run compiles thousands of query plans.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that small inputs exercise the sliced plans for large groups."""
    spark.conf.set(SLICE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    config_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, RECOMMENDED_SETTINGS[config_key])


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_plan(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")
