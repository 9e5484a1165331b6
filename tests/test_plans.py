"""Test invariants shared by all jobs and the physical plans of the core jobs."""

import re

import pytest

from tallyward.jobs import find_jobs
from tallyward.operators.geography.vintages import get_stored_ids
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tests.support.archives import collect_tuples, write_archive
from tests.support.jobs import get_physical_plan, run_selected

JOBS = find_jobs()
EXPECTED_EMPTY_ARCHIVE_ROWS = {
    "results_load_stats": [(0, 0, 0)],
    "catalog_summary": [(0, "")],
    "approx_distinct_rollup": [("all", None, 0, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def of_nothing(request, spark, tmp_path_factory):
    empty_archive = write_archive(tmp_path_factory.mktemp("archive"), None)
    return run_selected(
        request, spark, lambda name: collect_tuples(JOBS[name](spark, empty_archive))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(of_nothing, name):
    assert of_nothing[name].result() == EXPECTED_EMPTY_ARCHIVE_ROWS.get(name, [])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, archive):
    plan = get_physical_plan(JOBS["turnout_rollup"](spark, archive))
    assert "In(option_name, [ballots,registered])" in plan
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", read_schema)
        == "election_id precinct_id ward option_name option_votes".split()
    )


@pytest.mark.parametrize(
    "name", ["contest_standings", "precinct_winners", "mapping_data"]
)
def test_votes_are_partially_aggregated_before_shuffle(spark, archive, name):
    plan = get_physical_plan(JOBS[name](spark, archive))
    assert plan.index("partial_sum") < plan.index("hashpartitioning")
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2


@pytest.mark.parametrize(
    "name", ["lossy_cell_audit", "raw_file_key_report", "audit_boundary_keys"]
)
def test_input_text_is_parsed_without_python_udfs(spark, archive, name):
    assert not re.search("Python|Arrow", get_physical_plan(JOBS[name](spark, archive)))


def test_vintage_lookup_uses_partition_pruning(spark, archive, out):
    stored_df = Database(spark, out).boundaries.replace(
        Archive(spark, archive).boundaries()
    )
    assert re.search(
        r"PartitionFilters: .*valid_from_year#\d+ = 2014",
        get_physical_plan(get_stored_ids(stored_df, [2014])),
    )
