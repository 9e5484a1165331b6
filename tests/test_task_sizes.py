"""Tests that task count scales with the results table while task size stays bounded."""

import shutil

import pyarrow.parquet as pq
import pytest

from tallyward.jobs import find_jobs
from tallyward.operators.common.components import find_connected_components
from tallyward.session import (
    DEFAULT_TASK_BYTES,
    TASK_BYTES_SETTING,
    tune_session_for_size,
)
from tests.support.jobs import read_logged_events, logging_events, settings

JOBS = find_jobs()


@pytest.fixture(scope="module")
def row_groups(archive, tmp_path_factory):
    """Copy the archive and split its results into many Parquet row groups to simulate a large table."""
    archive_copy = shutil.copytree(
        archive, tmp_path_factory.mktemp("archive"), dirs_exist_ok=True
    )
    path = archive_copy / "election_results.parquet"
    results = pq.read_table(path)
    pq.write_table(results, path, row_group_size=len(results) // 40)
    return str(archive_copy)


@pytest.fixture
def task_bytes(spark):
    """Yield a setter for the bytes of results per task, so small inputs exercise the large-input code path."""
    yield lambda num_bytes: spark.conf.set(TASK_BYTES_SETTING, str(num_bytes))
    spark.conf.unset(TASK_BYTES_SETTING)


def test_tuning_scales_shuffle_partitions_without_modifying_original_session(spark):
    assert tune_session_for_size(spark, DEFAULT_TASK_BYTES) is spark
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        for num_tasks in (100, 600):
            tuned_session = tune_session_for_size(spark, num_tasks * DEFAULT_TASK_BYTES)
            assert tuned_session.conf.get("spark.sql.shuffle.partitions") == str(
                num_tasks
            )
            assert tuned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
            assert (
                tune_session_for_size(tuned_session, num_tasks * DEFAULT_TASK_BYTES)
                is tuned_session
            )
        assert spark.conf.getAll == original_conf


def test_connected_components_bounds_python_worker_input_per_task(spark, tmp_path):
    edges_df = spark.range(1_500_000).selectExpr(
        "id as a", "id - id % 100 + (id + 1) % 100 as b"
    )
    with logging_events(spark, tmp_path):
        assert (
            find_connected_components(edges_df).select("label").distinct().count()
            == 15_000
        )
    tasks = read_logged_events(tmp_path, "TaskEnd")
    metrics = (metric for task in tasks for metric in task["Task Info"]["Accumulables"])
    bytes_sent = [
        int(metric["Update"])
        for metric in metrics
        if metric["Name"] == "data sent to Python workers"
    ]
    # Each edge is four 8-byte values.
    assert max(bytes_sent) < 32 * 490_000
