"""Test geometry jobs against naive reference implementations."""

import math
from itertools import pairwise

import numpy as np
import pytest

from tallyward.operators.common.groups import DEFAULT_HOT_ROWS
from tallyward.operators.geography import interpolation
from tallyward.operators.geography.neighbourhoods import PrecinctGraph
from tallyward.operators.geography.simplification import SIMPLIFY_TOLERANCE
from tallyward.plans import turnout
from tallyward.plans.turnout_sql import TURNOUT_SPATIAL_AUTOCORRELATION
from tallyward.sources.archive import Archive
from tests.support import geometry
from tests.support.archives import assert_same_rows, group_rows, query, read
from tests.support.geometry import BoundaryMap, box, from_wkt, wkt
from tests.support.results import (
    get_latest_year,
    result_rows,
    compute_turnouts,
)


@pytest.fixture(scope="module")
def plan(archive):
    return BoundaryMap(archive)


@pytest.fixture(scope="module")
def overlaps(plan):
    vintage_pairs = pairwise(map(plan.of_vintage, plan.vintages))
    return [
        overlap
        for previous, current in vintage_pairs
        for overlap in plan.overlaps(previous, current)
    ]


def douglas_peucker_count(line):
    distances = [
        geometry.distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]
    ]
    if max(distances, default=0) <= SIMPLIFY_TOLERANCE:
        return 1
    split_index = distances.index(max(distances)) + 1
    return douglas_peucker_count(line[: split_index + 1]) + douglas_peucker_count(
        line[split_index:]
    )


def stretches(ring, endpoints):
    """Split the ring into arcs at each vertex that is in `endpoints`."""
    ring = ring[:-1]
    splits = [index for index, point in enumerate(ring) if point in endpoints] or [0]
    return [
        (ring * 2)[start : stop + 1]
        for start, stop in pairwise([*splits, splits[0] + len(ring)])
    ]


def compute_imputed_turnouts(archive):
    boundary_map = BoundaryMap(archive)
    turnouts = compute_turnouts(archive)
    expected = []
    for election, rows in group_rows(
        read(archive, "election_results"), lambda row: row["election_id"]
    ).items():
        year = get_latest_year(rows)
        precinct_by_shape = {
            boundary_map.shape_in_force(precinct_id, year): precinct_id
            for precinct_id in {row["precinct_id"] for row in rows}
        }
        precinct_by_shape.pop(None, None)
        hops = {
            shape_id: 0
            for shape_id, precinct_id in precinct_by_shape.items()
            if precinct_id in turnouts[election]
        }
        for shape_id in (queue := list(hops)):
            for neighbour in (
                boundary_map.neighbours[shape_id] & precinct_by_shape.keys()
            ) - hops.keys():
                hops[neighbour] = hops[shape_id] + 1
                queue.append(neighbour)
        missing_ids = [shape_id for shape_id in hops if hops[shape_id]]
        laplacian = np.zeros((len(missing_ids), len(missing_ids)))
        known_sums = np.zeros(len(missing_ids))
        for index, shape_id in enumerate(missing_ids):
            for neighbour in (
                boundary_map.neighbours[shape_id] & precinct_by_shape.keys()
            ):
                laplacian[index, index] += 1
                if hops[neighbour]:
                    laplacian[index, missing_ids.index(neighbour)] -= 1
                else:
                    known_sums[index] += turnouts[election][
                        precinct_by_shape[neighbour]
                    ]
        imputed = dict(
            zip(missing_ids, np.linalg.solve(laplacian, known_sums).tolist())
        )
        expected += [
            (election, precinct_id, hops.get(shape_id), imputed.get(shape_id))
            for shape_id, precinct_id in precinct_by_shape.items()
            if hops.get(shape_id) != 0
        ]
    return expected


def test_imputes_missing_turnout_with_neighbour_mean(spark, archive):
    assert_same_rows(
        turnout.fill_missing_turnout(spark, archive), compute_imputed_turnouts(archive)
    )


def test_splits_large_imputation_region_across_tasks(spark, build, hot_above):
    hot_above(3)
    layout = "1........9.5 ...."
    boundaries = [
        (x, f"{x:05d}", 2020, None, wkt([box(x, 0)]))
        for x, cell in enumerate(layout, 1)
        if cell != " "
    ]
    counts = [(1, 0, f"{x:05d}", "registered", 10) for x in range(1, len(layout) + 1)]
    counts += [
        (1, 0, f"{x:05d}", "ballots", int(cell))
        for x, cell in enumerate(layout, 1)
        if cell.isdigit()
    ]
    archive_dir = build(
        precinct_geometries=boundaries, election_results=result_rows(*counts)
    )
    archive = Archive(spark, archive_dir)
    graph = PrecinctGraph.of(archive.boundaries())
    imputed_df = interpolation.interpolate_turnout(
        archive.results(), graph, gaps_per_piece=3
    )
    assert_same_rows(imputed_df, compute_imputed_turnouts(archive_dir))


@pytest.fixture
def stacked(build):
    """Archive of 30 precincts with identical polygons, two alongside them, and two collapsed to one point."""
    rings = [box(0, 0)] * 30 + [box(1, 0), box(2, 0)] + [[(9, 9)] * 4] * 2
    rows = []
    for index in range(len(rings)):
        counts = {"registered": 100, "ballots": index**2 % 90} if index % 4 else {}
        counts |= {"Yes": 5, "No": 9 * (index % 10 == 5)}
        rows += [(1, 1, f"{index:05d}", name, count) for name, count in counts.items()]
    boundaries = [
        (index, f"{index:05d}", 2020, None, wkt([ring]))
        for index, ring in enumerate(rings)
    ]
    return build(precinct_geometries=boundaries, election_results=result_rows(*rows))


def test_duplicate_geometries_are_mutual_neighbours(spark, stacked):
    assert_same_rows(
        turnout.fill_missing_turnout(spark, stacked), compute_imputed_turnouts(stacked)
    )
    actual = turnout.turnout_spatial_autocorrelation(spark, stacked).toArrow()
    # 22 of the 30 precincts with identical polygons have a turnout value.
    assert actual["link_count"].to_pylist() == [22 * 21 // 2 + 22 + 1]
    assert_same_rows(actual, query(stacked, TURNOUT_SPATIAL_AUTOCORRELATION))
