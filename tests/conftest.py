"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from dqstream.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "dqstream-tests",
        # Retry failed tasks, as a cluster would.
        master="local[*,2]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset with saved models and all other tables empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **made_up.make_saved_models()
    )


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch) -> None:
    """Force every join that checks its input size to take the non-broadcast path."""
    monkeypatch.setattr("dqstream.operators.skew.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("dqstream.operators.skew.MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
