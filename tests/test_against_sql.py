"""Check that jobs match their reference SQL, where it exists, and avoid plan operators that do not scale."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyward.jobs import find_jobs
from tests.support.archives import assert_same_rows, query
from tests.support.jobs import (
    read_logged_events,
    logging_events,
    losing_shuffle_output,
    run_selected,
)

JOBS = find_jobs()


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(archive, name, actual):
    expected = query(archive, get_reference_sql(name))
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def event_log(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def outputs(request, spark, archive, event_log):
    with logging_events(spark, event_log):
        return run_selected(
            request, spark, lambda name: JOBS[name](spark, archive).toArrow()
        )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(archive, outputs, name):
    check(archive, name, outputs[name].result())


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_returns_rows(outputs, name):
    assert outputs[name].result().num_rows > 0


@pytest.mark.parametrize("name", ["load_election_results"])
def test_executed_plans_have_no_cross_joins_or_non_vectorized_udfs(
    outputs, event_log, name
):
    plans = [
        event["physicalPlanDescription"]
        for event in read_logged_events(event_log, "SQLExecutionStart")
    ]
    assert len(plans) > len(outputs) and any(
        "InsertIntoHadoopFsRelation" in plan for plan in plans
    )
    assert not [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    ]


@pytest.fixture(scope="module")
def outputs_despite_losses(request, spark, archive):
    with losing_shuffle_output(spark, every_seconds=2):
        return run_selected(
            request, spark, lambda name: JOBS[name](spark, archive).toArrow()
        )
