"""Tests that jobs over the entire results table shuffle less data than grouping by the full key."""

import re
from hashlib import sha256

import pytest

from tallyward.operators.analysis import views
from tallyward.operators.geography.overlay import reallocate_to_latest_vintage
from tallyward.sources import lasting_views
from tallyward.sources.archive import Archive
from tests.support.archives import assert_same_rows, write_archive
from tests.support.geometry import box, wkt
from tests.support.jobs import get_physical_plan, settings, measure_shuffle_bytes
from tests.support.results import result_rows


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory):
    """Build an archive with one ward of 20 precincts and 300 contests with synthetic option names.

    The precincts start as vertical strips and are later redrawn as horizontal strips.
    """
    votes = [
        (
            5,
            contest,
            f"01{precinct:03}",
            sha256(f"{contest} {option}".encode()).hexdigest(),
            precinct,
        )
        for contest in range(300)
        for option in range(2)
        for precinct in range(20)
    ]
    geometries = [
        (n, f"01{n:03}", 2020, 2021, wkt([box(n, 0, 1, 20)])) for n in range(20)
    ]
    geometries += [
        (20 + n, f"01{n:03}", 2022, None, wkt([box(0, n, 20, 1)])) for n in range(20)
    ]
    tables = {
        "election_results": result_rows(*votes),
        "precinct_geometries": geometries,
    }
    return Archive(
        spark, write_archive(tmp_path_factory.mktemp("archive"), None, **tables)
    )


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    """Return a function that measures the shuffle bytes of `build_df()` with 40 shuffle partitions."""

    def measure(build_df):
        with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
            return measure_shuffle_bytes(
                spark,
                tmp_path_factory.mktemp("events") / "log",
                lambda: build_df().toArrow(),
            )

    return measure


@pytest.mark.parametrize("name", ["contest_summary", "mapping_data"])
def test_persistent_view_reduces_shuffle_by_colocating_adjacent_precincts(
    spark, ward, shuffled, name
):
    baseline_bytes = shuffled(lambda: getattr(views, name)(ward.results()))
    assert (
        shuffled(lambda: spark.sql(lasting_views.VIEWS[name], results=ward.results()))
        < 0.7 * baseline_bytes
    )


def test_vote_reallocation_explodes_rows_after_final_shuffle(ward, hot_above):
    reallocated_df = reallocate_to_latest_vintage(ward.results(), ward.boundaries())
    assert (
        re.findall(r"\(\d+\) (Exchange|Generate)", get_physical_plan(reallocated_df))[
            -1
        ]
        == "Generate"
    )
    assert reallocated_df.toArrow()["estimated_votes"].to_pylist() == pytest.approx(
        [9.5] * 12_000
    )
    hot_above(100)
    assert_same_rows(
        reallocate_to_latest_vintage(ward.results(), ward.boundaries()), reallocated_df
    )
