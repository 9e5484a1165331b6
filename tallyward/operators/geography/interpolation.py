"""Spatial interpolation of missing turnout, where each gap takes the mean turnout of its neighbours.

Each connected component of gaps forms one sparse linear system. Components are packed into bounded
partitions (the `piece` column), each solved exactly within a task. Only components larger than a partition
are split. These use distributed conjugate gradients, preconditioned by the exact per-partition solves.

A location groups an election's precincts by shape and by whether turnout is missing. A gap is a location
with missing turnout.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, expr, isnull, least, lit

from tallyward.functions.arrow_arrays import find_rows, unnest
from tallyward.operators.analysis.turnout import (
    election_years,
    compute_precinct_turnout,
)
from tallyward.operators.common.components import with_component_label
from tallyward.operators.common.groups import (
    transform_with_skew_handling,
    map_whole_groups,
)
from tallyward.operators.common.numbering import number_rows
from tallyward.operators.common.relational import lookup
from tallyward.operators.geography.neighbourhoods import PrecinctGraph
from tallyward.runtime import materialize, run_concurrently
from tallyward.schemas import ELECTION_PRECINCT_KEY

GAPS_PER_PARTITION = 250_000
# A split component has converged when re-solving its partitions would change no estimate by more than this.
TOLERANCE = 1e-10

_LOCATION_KEYS = ["election_id", "shape_id"]
_PARTITION_KEYS = ["election_id", "piece"]
_GAP_COLUMNS = [*_LOCATION_KEYS, "piece", "weight"]
_SOLUTION_SCHEMA = "election_id bigint, shape_id bigint, hops int, value double"


def interpolate_turnout(
    results: DataFrame,
    graph: PrecinctGraph,
    gaps_per_piece: int = GAPS_PER_PARTITION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate missing turnout for mapped precincts, with the number of `hops` to the nearest known value."""

    def solve_regular(precincts: DataFrame) -> DataFrame:
        locations = _aggregate_by_location(precincts).withColumn(
            "piece", expr("if(turnout is null, 0L, null)")
        )
        return _solve_equations(_build_equations(_get_gap_edges(locations, graph)))

    def solve_hot(precincts: DataFrame) -> DataFrame:
        locations = _partition_gaps(
            materialize(_aggregate_by_location(precincts)), graph, gaps_per_piece
        )
        edges = materialize(_get_gap_edges(locations, graph))
        cut_edges = materialize(
            edges.filter("other_piece != piece").select(
                *_GAP_COLUMNS, "other_id", "other_weight"
            )
        )
        if cut_edges.isEmpty():
            return _solve_equations(_build_equations(edges))
        coupled_keys = cut_edges.select(*_PARTITION_KEYS).distinct()
        local, coupled = (
            _build_equations(lookup(edges, coupled_keys, _PARTITION_KEYS, how))
            for how in ("left_anti", "left_semi")
        )
        return _solve_equations(local).unionByName(
            _solve_split_components(materialize(coupled), cut_edges, tolerance)
        )

    turnout_with_year = lookup(
        compute_precinct_turnout(results),
        election_years(results),
        ["election_id"],
        "inner",
    )
    mapped_precincts = materialize(
        graph.place(turnout_with_year).select(*_LOCATION_KEYS, "precinct_id", "turnout")
    )
    solution = transform_with_skew_handling(
        mapped_precincts, ["election_id"], solve_regular, solve_hot
    )
    gaps = mapped_precincts.filter("turnout is null").drop("turnout")
    estimate_sql = "if(hops is null, null, value) as estimated_turnout"
    return lookup(gaps, solution, _LOCATION_KEYS).selectExpr(
        *ELECTION_PRECINCT_KEY, "hops", estimate_sql
    )


def _aggregate_by_location(precincts: DataFrame) -> DataFrame:
    """Return each location's mean `turnout`, with its precinct count as `weight`."""
    grouped = precincts.groupBy(*_LOCATION_KEYS, isnull("turnout").alias("is_gap"))
    return grouped.agg(
        count("*").alias("weight"), avg("turnout").alias("turnout")
    ).drop("is_gap")


def _get_gap_edges(locations: DataFrame, graph: PrecinctGraph) -> DataFrame:
    return (
        graph.both_ways()
        .link(locations, "turnout", "weight", "piece")
        .filter("turnout is null")
    )


def _build_equations(edges: DataFrame) -> DataFrame:
    """Collect each gap's neighbours `inside` its partition, and the weight, known sum and minimum hops of the rest."""
    return edges.groupBy(*_GAP_COLUMNS).agg(
        expr("sum(coalesce(other_weight * other_turnout, 0)) as outside_sum"),
        expr("sum(if(other_piece = piece, 0, other_weight)) as outside_weight"),
        expr("min(if(other_turnout is null, null, 0)) as outside_hops"),
        expr("collect_list(if(other_piece = piece, other_id, null)) as inside"),
    )


def _solve_equations(equations: DataFrame) -> DataFrame:
    """Solve for each gap's `hops` and `value`, treating values outside its partition as fixed."""
    return map_whole_groups(
        equations, _PARTITION_KEYS, _solve_partitions, _SOLUTION_SCHEMA
    )


def _solve_partitions(gaps: pa.Table) -> pa.Table:
    neighbour_ids, src = unnest(gaps["inside"].combine_chunks())
    dst = find_rows(
        gaps,
        gaps.select(["election_id"]).take(src).append_column("shape_id", neighbour_ids),
    )

    hops = gaps["outside_hops"].cast(pa.float64()).fill_null(np.inf).to_numpy() + 1
    while (is_shorter := hops[dst] + 1 < hops[src]).any():
        np.minimum.at(hops, src[is_shorter], hops[dst[is_shorter]] + 1)
    is_unreachable = np.isinf(hops)

    weight = gaps["weight"].to_numpy().astype(float)
    outside_weight, outside_sum = (
        weight * gaps[f"outside_{name}"].to_numpy() for name in ("weight", "sum")
    )
    solution = _solve_laplacian(
        src, dst, weight[src] * weight[dst], outside_weight, outside_sum
    )
    return (
        gaps.select(_LOCATION_KEYS)
        .append_column(
            "hops",
            pa.array(
                np.where(is_unreachable, 0, hops), pa.int32(), mask=is_unreachable
            ),
        )
        .append_column("value", pa.array(solution))
    )


def _solve_laplacian(
    src: np.ndarray,
    dst: np.ndarray,
    edge_weights: np.ndarray,
    known_weight: np.ndarray,
    known_sum: np.ndarray,
) -> np.ndarray:
    """Solve `degree * x - weighted sum of unknown neighbours = known_sum` by conjugate gradients."""
    num_nodes = len(known_sum)
    degree = known_weight + np.bincount(src, edge_weights, num_nodes)
    solution = np.zeros(num_nodes)
    residual = direction = known_sum
    error = initial_error = residual @ residual
    while error > 1e-28 * initial_error:
        matvec = degree * direction - np.bincount(
            src, edge_weights * direction[dst], num_nodes
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return solution


def _partition_gaps(
    locations: DataFrame, graph: PrecinctGraph, gaps_per_piece: int
) -> DataFrame:
    """Assign gaps to partitions of at most `2 * gaps_per_piece`, splitting only components above `gaps_per_piece`."""
    gaps = locations.filter("turnout is null").withColumn(
        "node", concat_ws(" ", *_LOCATION_KEYS)
    )
    labelled = with_component_label(
        gaps, "node", graph.link(gaps, "node").select("node", "other_node"), "hole"
    )
    numbered = number_rows(labelled, ["hole", "shape_id"], "number")
    component_ranges = numbered.groupBy("hole").agg(
        F.min("number").alias("first_number"), count("*").alias("size")
    )
    partition_id = expr(
        f"if(size <= {gaps_per_piece}, first_number, number) div {gaps_per_piece}"
    )
    assigned = lookup(numbered, component_ranges, ["hole"]).select(
        *locations.columns, partition_id.alias("piece")
    )
    return assigned.unionByName(
        locations.filter("turnout is not null"), allowMissingColumns=True
    )


def _solve_split_components(
    equations: DataFrame, cut_edges: DataFrame, tolerance: float
) -> DataFrame:
    hops, values = run_concurrently(
        equations.sparkSession,
        lambda: _propagate_hops(equations, cut_edges),
        lambda: _interpolate_distributed(equations, cut_edges, tolerance),
    )
    return hops.select(*_LOCATION_KEYS, "hops").join(values, _LOCATION_KEYS)


def _aggregate_cross_partition_neighbours(
    cut_edges: DataFrame, solution: DataFrame, agg_sql: str
) -> DataFrame:
    """Evaluate `agg_sql` over the `solution` rows of each gap's neighbours in other partitions."""
    neighbours = cut_edges.join(
        solution.withColumnRenamed("shape_id", "other_id"), ["election_id", "other_id"]
    )
    return neighbours.groupBy(*_LOCATION_KEYS).agg(expr(agg_sql))


def _propagate_hops(equations: DataFrame, cut_edges: DataFrame) -> DataFrame:
    """Propagate shortest-path distances across one partition boundary per iteration until they converge."""
    equations = equations.withColumn("outside_sum", lit(0.0))
    while True:
        solution = materialize(_solve_equations(equations))
        candidates = _aggregate_cross_partition_neighbours(
            cut_edges, solution, "min(hops) as offered"
        ).join(solution, _LOCATION_KEYS)
        shorter_paths = candidates.filter("offered + 1 < coalesce(hops, offered + 2)")
        updates = materialize(shorter_paths.select(*_LOCATION_KEYS, "offered"))
        if updates.isEmpty():
            return solution
        joined = equations.join(updates, _LOCATION_KEYS, "left")
        min_hops = least("outside_hops", "offered")
        equations = materialize(
            joined.withColumn("outside_hops", min_hops).drop("offered")
        )


def _interpolate_distributed(
    equations: DataFrame, cut_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve by Chronopoulos-Gear preconditioned conjugate gradients, with one global reduction per iteration.

    `outside_sum` holds the residual, and solving each partition against it gives `correction`. The system matrix
    times `correction` equals the residual minus the contributions from other partitions, so only gaps on a
    partition boundary need to exchange values.
    """
    state = equations.withColumns(
        dict.fromkeys(["estimate", "direction", "direction_image"], lit(0.0))
    )
    prev_error = step_size = np.inf
    while True:
        solution = materialize(_solve_equations(state))
        contributions = _aggregate_cross_partition_neighbours(
            cut_edges, solution, "sum(other_weight * value) as pull"
        )
        joined = state.join(solution, _LOCATION_KEYS).join(
            contributions, _LOCATION_KEYS, "left"
        )
        state = materialize(
            joined.selectExpr(
                *state.columns,
                "value as correction",
                "outside_sum - nvl(pull, 0) as image",
            )
        )
        error, curvature, max_correction = state.selectExpr(
            "sum(weight * correction * outside_sum)",
            "sum(weight * correction * image)",
            "max(abs(correction))",
        ).first()
        if max_correction <= tolerance:
            return state.selectExpr(*_LOCATION_KEYS, "estimate + correction as value")
        beta = error / prev_error
        prev_error = error
        step_size = error / (curvature - beta * error / step_size)
        state = (
            state.withColumn("direction", col("correction") + beta * col("direction"))
            .withColumn("direction_image", col("image") + beta * col("direction_image"))
            .withColumn("estimate", col("estimate") + step_size * col("direction"))
            .withColumn(
                "outside_sum", col("outside_sum") - step_size * col("direction_image")
            )
            .drop("correction", "image")
        )
