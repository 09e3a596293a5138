from __future__ import annotations

import os
from pathlib import Path

import pytest

from greenlane.session import build_session
from tests.messy_tables import generate_messy_tables
from tests.support import session_settings, write_tables


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Midnight DST transitions expose unintended time zone conversions of wall-clock times.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={work_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small inputs span many partitions, as at scale."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a realistic dataset with about 20,000 leaves."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to a dataset 10x the size of ``sample_tables``, for model evaluation."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
