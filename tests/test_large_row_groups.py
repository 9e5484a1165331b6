"""Test that the task scanning a large row group shuffles its rows without buffering them in memory."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.jobs import find_jobs
from tallyward.operators.common.groups import HOT_ROWS_SETTING
from tallyward.session import TASK_BYTES_SETTING
from tests.support.archives import assert_same_rows, write_archive
from tests.support.jobs import read_logged_events, logging_events, get_physical_plan
from tests.support.results import result_rows

JOBS = find_jobs()
PRECINCT_AGGREGATION_JOBS = ["mapping_data", "candidate_swing", "precinct_winners"]
ROLLUP_JOBS = [
    "bellwether_precincts",
    "reconcile_precinct_totals",
    "double_counted_contests",
]
SKEW_AWARE_JOBS = ["candidate_swing", "precinct_winners", *ROLLUP_JOBS]


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory):
    """Synthetic results with duplicates, ties, null years and precinct IDs, and zero-vote and hot precincts."""
    precincts = [None, *(f"01{precinct_index:03}" for precinct_index in range(40))]
    votes = [
        (
            election,
            contest,
            precinct,
            name,
            precinct_index * (election + contest * option_index) % 7,
        )
        for election in range(1, 5)
        for contest in range(3)
        for precinct_index, precinct in enumerate(precincts)
        for option_index, name in enumerate(["Yes", "YES", "No", "ballots"])
    ]
    skewed_votes = [row for row in votes if row[2] == "01003"] * 10
    rows = result_rows(*votes, *votes[::5], *skewed_votes) + result_rows(
        *votes[::9], year=None
    )
    rows_with_ids = [(result_id, *row[1:]) for result_id, row in enumerate(rows, 1)]
    archive_dir = write_archive(
        tmp_path_factory.mktemp("archive"), None, election_results=rows_with_ids
    )
    assert (
        pq.read_metadata(Path(archive_dir, "election_results.parquet")).num_row_groups
        == 1
    )
    return archive_dir


@pytest.fixture
def small_tasks(spark, one_row_group):
    """Spark session whose target task size is one tenth of the row group size."""
    file_size = Path(one_row_group, "election_results.parquet").stat().st_size
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, str(file_size // 10))
    return session


@pytest.mark.parametrize("name", PRECINCT_AGGREGATION_JOBS)
def test_large_row_group_is_shuffled_once_without_buffering(
    spark, small_tasks, one_row_group, tmp_path, name
):
    expected = JOBS[name](spark, one_row_group).toArrow()
    actual_df = JOBS[name](small_tasks, one_row_group)
    with logging_events(spark, tmp_path):
        assert_same_rows(actual_df.toArrow(), expected)

    task_metrics = [
        (event["Stage ID"], event["Task Metrics"])
        for event in read_logged_events(tmp_path, "TaskEnd")
    ]
    scan_peak_memory = [
        metrics["Peak Execution Memory"]
        for _, metrics in task_metrics
        if metrics["Input Metrics"]["Records Read"]
    ]
    assert scan_peak_memory and max(scan_peak_memory) == 0
    shuffle_stages = {
        stage
        for stage, metrics in task_metrics
        if metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
    }
    assert len(shuffle_stages) == 1


@pytest.mark.parametrize("name", ROLLUP_JOBS)
def test_rollups_repartition_results_by_precinct(
    spark, small_tasks, one_row_group, name
):
    actual_df = JOBS[name](small_tasks, one_row_group)
    assert re.search(
        r"hashpartitioning\(precinct_id#\d+, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(actual_df),
    )
    assert_same_rows(actual_df.toArrow(), JOBS[name](spark, one_row_group).toArrow())


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_skewed_precinct_in_large_input_is_aggregated_separately(
    spark, small_tasks, one_row_group, name
):
    expected = JOBS[name](spark, one_row_group).toArrow()
    small_tasks.conf.set(HOT_ROWS_SETTING, "200")
    actual_df = JOBS[name](small_tasks, one_row_group)
    assert expected.num_rows and "Union" in get_physical_plan(actual_df)
    assert_same_rows(actual_df.toArrow(), expected)


def test_large_mapping_data_is_sorted_with_nulls_last(small_tasks, one_row_group):
    sort_columns = ["year", "contest_id", "precinct_id", "option_name"]
    sort_keys = (
        JOBS["mapping_data"](small_tasks, one_row_group).toArrow().select(sort_columns)
    )
    assert sort_keys["year"].null_count and sort_keys["precinct_id"].null_count
    assert sort_keys.equals(
        sort_keys.sort_by([(column, "ascending") for column in sort_columns])
    )
