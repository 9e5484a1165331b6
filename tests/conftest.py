import os
from pathlib import Path

import pytest

from tallyward.operators.common.groups import HOT_ROWS_SETTING
from tallyward.session import create_local_session
from tests.support import awkward
from tests.support.archives import write_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive", help="check the jobs on this archive instead of the built one"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.log.level": "FATAL",
    }
    session = create_local_session(8, spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(request, samples, tmp_path_factory):
    """Return `--archive` if set, or the smallest sample archive with edge-case rows added to every table."""
    archive_override = request.config.getoption("--archive", None)
    return archive_override or write_archive(
        tmp_path_factory.mktemp("archive"),
        samples / "sf0.001",
        **awkward.build_tables()
    )


@pytest.fixture(scope="session")
def realistic_archive(request, samples):
    """Return an archive large enough for model evaluation."""
    return request.config.getoption("--archive", None) or str(samples / "sf0.01")


@pytest.fixture
def build(tmp_path_factory):
    """Return a factory that writes an archive from lists of rows. Unspecified tables are empty."""
    return lambda **tables: write_archive(
        tmp_path_factory.mktemp("archive"), None, **tables
    )


@pytest.fixture
def hot_above(spark):
    """Yield a setter for the hot-key row threshold, so that small inputs can exercise skew handling."""
    yield lambda threshold: spark.conf.set(HOT_ROWS_SETTING, str(threshold))
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture
def out(tmp_path):
    """Return a path for a new output database."""
    return str(tmp_path / "database")
