"""Quantile and natural breaks classification for turnout choropleth maps."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    col,
    collect_list,
    expr,
    floor,
    sort_array,
)

from tallyward.operators.analysis.turnout import election_years, precinct_turnout
from tallyward.operators.common.numbering import rank_within_groups
from tallyward.operators.common.relational import fan_out, lookup
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    join_effective_boundary,
)
from tallyward.runtime import materialize
from tallyward.schemas import ELECTION_PRECINCT_KEY

NUM_CLASSES = 5

# Each bin of the initial histogram holds at most 1/_RANK_BINS of an election's distinct turnouts and spans at
# most _BIN_WIDTH on an asinh scale (logarithmic above 1). This keeps the bin count low and isolates outliers.
_RANK_BINS = 4096
_BIN_WIDTH = 1e-3
# Breaks have converged once no turnout is more than this past the midpoint between adjacent class means.
_BREAK_TOLERANCE = 4e-5
_INITIAL_CUT_CANDIDATES = 128


def assign_quantile_classes(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each precinct its exact turnout quintile per election and join its boundary. Ties share a class."""
    turnouts = precinct_turnout(results).select(*ELECTION_PRECINCT_KEY, "turnout")
    ranked = rank_within_groups(
        turnouts, ["election_id"], ["turnout", "precinct_id"], "rank", "precincts"
    )
    classes = ranked.groupBy("election_id", "turnout").agg(
        expr(f"int(1 + {NUM_CLASSES} * (min(rank) - 1) div max(precincts))").alias(
            "map_class"
        )
    )
    classified = lookup(ranked, classes, ["election_id", "turnout"])
    classified_with_year = lookup(classified, election_years(results), ["election_id"])
    return join_effective_boundary(
        classified_with_year, build_effective_periods(boundaries)
    ).select(*ELECTION_PRECINCT_KEY, "turnout", "map_class", "precinct_geometry_id")


def assign_natural_break_classes(results: DataFrame) -> DataFrame:
    """Assign each precinct its natural breaks turnout class per election, along with the class mean.

    Breaks are initialised from a histogram and refined by aggregating the actual turnouts, so no single task
    processes all precincts of a large election.
    """
    turnouts = materialize(
        precinct_turnout(results).select(*ELECTION_PRECINCT_KEY, "turnout")
    )
    breaks_udf = arrow_udf(_compute_breaks, "array<double>")
    initial_breaks = _build_histograms(turnouts).select(
        "election_id", breaks_udf("bins").alias("breaks")
    )
    return (
        lookup(
            turnouts,
            refine_class_breaks(turnouts, initial_breaks),
            ["election_id"],
            "inner",
        )
        .withColumn(
            "map_class", expr("1 + size(filter(legend.top, top -> top < turnout))")
        )
        .withColumn("class_mean", expr("element_at(legend, map_class).mean"))
        .drop("legend")
    )


def refine_class_breaks(turnouts: DataFrame, pending_breaks: DataFrame) -> DataFrame:
    """Refine each election's `breaks` to convergence and return its `legend`: the min, max and mean per class.

    Each iteration moves alternate breaks to the midpoint of the adjacent class means, so no class becomes empty.
    """
    midpoint = "(legend[i].mean + legend[i + 1].mean) / 2"
    indices = f"sequence(0, {NUM_CLASSES - 2})"
    has_converged = expr(
        f"""forall({indices},
                   i -> {midpoint} between legend[i].top - {_BREAK_TOLERANCE} and legend[i + 1].bottom + {_BREAK_TOLERANCE})"""
    )
    converged_legends = []
    for iteration in count():
        legends = materialize(
            lookup(turnouts, pending_breaks, ["election_id"], "inner")
            .groupBy("election_id", expr("size(filter(breaks, top -> top < turnout))"))
            .agg(
                expr(
                    "struct(min(turnout) as bottom, max(turnout) as top, avg(turnout) as mean) as class"
                )
            )
            .groupBy("election_id")
            .agg(sort_array(collect_list("class")).alias("legend"))
        )
        converged_legends.append(legends.filter(has_converged))
        next_breaks = f"transform({indices}, i -> if((i + {iteration}) % 2 = 0, {midpoint}, legend[i].top)) as breaks"
        pending_breaks = legends.filter(~has_converged).selectExpr(
            "election_id", next_breaks
        )
        if pending_breaks.isEmpty():
            return reduce(DataFrame.union, converged_legends)


def _build_histograms(turnouts: DataFrame) -> DataFrame:
    """Build sorted `bins` (max, count and sum) for each election with at least `NUM_CLASSES` distinct turnouts."""
    value_counts = turnouts.groupBy("election_id", "turnout").count()
    rank_bin = expr(f"(rank - 1) * {_RANK_BINS} div distinct_values")
    value_bin = floor(asinh("turnout") / _BIN_WIDTH)
    bins = (
        rank_within_groups(
            value_counts, ["election_id"], ["turnout"], "rank", "distinct_values"
        )
        .filter(col("distinct_values") >= NUM_CLASSES)
        .groupBy("election_id", rank_bin, value_bin)
        .agg(
            expr(
                "struct(max(turnout) as top, sum(count) as count, sum(count * turnout) as sum) as bin"
            )
        )
    )
    sorted_bins = sort_array(collect_list("bin")).alias("bins")
    return fan_out(bins, "election_id").groupBy("election_id").agg(sorted_bins)


def _compute_breaks(histograms: pa.Array) -> pa.Array:
    """For each histogram, return the maximum turnout of every class except the last."""
    breaks = []
    for histogram in histograms:
        upper_bounds, counts, sums = (
            field.to_numpy() for field in histogram.values.flatten()
        )
        breaks.append(
            [upper_bounds[end - 1] for end in _find_optimal_cuts(counts, sums)[:-1]]
        )
    return pa.array(breaks, pa.list_(pa.float64()))


def _find_optimal_cuts(counts: np.ndarray, sums: np.ndarray) -> list[int]:
    """Return each class's exclusive end index in the sorted bins, minimising the within-class sum of squares."""
    means = sums / counts
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    cum_sums = np.concatenate([[0], np.cumsum(counts * (means - np.median(means)))])

    def compute_gain(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Return the reduction in squared error from giving the bins in `[start, end)` their own mean."""
        class_size = cum_counts[end] - cum_counts[start]
        return np.where(
            class_size > 0,
            (cum_sums[end] - cum_sums[start]) ** 2 / np.maximum(class_size, 1),
            -np.inf,
        )

    # Run Fisher-Jenks over evenly spaced cuts and the widest gaps. With few bins, these cover every possible cut.
    evenly_spaced = np.linspace(0, len(counts), _INITIAL_CUT_CANDIDATES).astype(int)
    candidates = np.union1d(
        evenly_spaced, np.argsort(np.diff(means))[-_INITIAL_CUT_CANDIDATES:] + 1
    )
    gains = compute_gain(candidates[:, None], candidates)
    best_gains, backpointers = gains[0], []
    for _ in range(NUM_CLASSES - 1):
        total_gains = best_gains[:, None] + gains
        best_gains = total_gains.max(0)
        backpointers.append(total_gains.argmax(0))
    path = [len(candidates) - 1]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    cuts = [0, *candidates[path[::-1]]]

    # Refine by moving each cut to the best position between its neighbours until no cut improves.
    improved = True
    while improved:
        improved = False
        for i in range(1, NUM_CLASSES):
            positions = np.arange(cuts[i - 1] + 1, cuts[i + 1])
            scores = compute_gain(cuts[i - 1], positions) + compute_gain(
                positions, cuts[i + 1]
            )
            if scores.max() > scores[cuts[i] - positions[0]]:
                cuts[i], improved = positions[scores.argmax()], True
    return cuts[1:]
