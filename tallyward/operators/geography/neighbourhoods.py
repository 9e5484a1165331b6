"""Analysis of results over the precinct adjacency graph.

Graph nodes are distinct shapes rather than precincts. Precincts that share a geometry are all adjacent to
each other, but those pairs are never enumerated, regardless of the number of duplicates.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, count, explode, expr

from tallyward.functions.arrow_arrays import find_rows, unnest
from tallyward.operators.analysis.tallies import (
    get_precinct_vote_rows,
    sum_option_votes,
    get_top_two,
)
from tallyward.operators.common.components import (
    find_min_reachable_nodes,
    with_component_aggregates,
)
from tallyward.operators.common.groups import (
    transform_with_skew_handling,
    map_whole_groups,
)
from tallyward.operators.common.relational import lookup, force_shuffle_join
from tallyward.operators.geography.spatial import DeduplicatedShapes
from tallyward.operators.geography.topology import shared_borders
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    join_effective_boundary,
)
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY, CONTEST_PRECINCT_KEY

_CONTEST_WINNER_KEY = [*CONTEST_KEY, "winner"]
_PRECINCT_WINNER_KEY = [*CONTEST_PRECINCT_KEY, "winner"]
_REGIONS_SCHEMA = (
    "election_id bigint, contest_id bigint, precinct_id string, winner string, "
    "region_id string, region_size bigint"
)


@dataclass(frozen=True)
class PrecinctGraph:
    """Adjacency graph: `periods` maps precincts to shape_id over time; `borders` links shape_id to other_id."""

    periods: DataFrame
    borders: DataFrame

    @classmethod
    def of(cls, boundaries: DataFrame) -> Self:
        """Build the graph with one edge per shared border, including self-loops."""
        shapes = DeduplicatedShapes.of(boundaries)
        periods = build_effective_periods(boundaries).join(
            shapes.members, "precinct_geometry_id"
        )
        borders = shared_borders(shapes).select("shape_id", "other_id")
        return cls(periods.drop("precinct_geometry_id"), borders)

    def both_ways(self) -> Self:
        """Return a symmetric graph, with each edge between two shapes listed in both directions."""
        endpoints_expr = "explode(array_distinct(array(shape_id, other_id))) as side"
        borders = self.borders.selectExpr("*", endpoints_expr).selectExpr(
            "side as shape_id", "if(side = shape_id, other_id, shape_id) as other_id"
        )
        return replace(self, borders=borders)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the shape_id effective for each row's precinct_id and year, dropping unmatched rows."""
        return join_effective_boundary(rows, self.periods, "inner").drop("year")

    def link(self, nodes: DataFrame, *columns: str) -> DataFrame:
        """Self-join adjacent shapes within an election, prefixing the neighbour's `columns` with other_."""
        renamed = [f"{column} as other_{column}" for column in columns]
        neighbours = force_shuffle_join(
            nodes.selectExpr("election_id", "shape_id as other_id", *renamed)
        )
        edges = lookup(nodes, self.borders, ["shape_id"], "inner")
        return lookup(edges, neighbours, ["election_id", "other_id"], "inner")


def find_winner_regions(results: DataFrame, graph: PrecinctGraph) -> DataFrame:
    """Label each precinct that has a winner with its contiguous region of same-winner precincts."""
    adjacency = graph.borders.groupBy("shape_id").agg(
        collect_list("other_id").alias("touches")
    )
    periods = materialize(lookup(graph.periods, adjacency, ["shape_id"]))

    def get_precinct_winners(rows: DataFrame) -> DataFrame:
        totals = sum_option_votes(
            rows, CONTEST_PRECINCT_KEY, F.max("year").alias("option_year")
        )
        winners = get_top_two(
            totals, CONTEST_PRECINCT_KEY, year=F.max("option_year")
        ).filter("winner is not null")
        return join_effective_boundary(winners, periods, "inner").select(
            *_PRECINCT_WINNER_KEY, "shape_id", "touches"
        )

    def transform_regular(rows: DataFrame) -> DataFrame:
        winners = get_precinct_winners(rows.repartition(*CONTEST_KEY))
        return map_whole_groups(
            winners, CONTEST_KEY, _label_regions_local, _REGIONS_SCHEMA
        )

    def transform_skewed(rows: DataFrame) -> DataFrame:
        return _label_regions_distributed(materialize(get_precinct_winners(rows)))

    return transform_with_skew_handling(
        get_precinct_vote_rows(results),
        CONTEST_KEY,
        transform_regular,
        transform_skewed,
    )


def _label_regions_local(won: pa.Table) -> pa.Table:
    won = won.sort_by("precinct_id")
    neighbour_ids, src = unnest(won["touches"].combine_chunks())
    dst = find_rows(
        won,
        won.select(_CONTEST_WINNER_KEY)
        .take(src)
        .append_column("shape_id", neighbour_ids),
    )
    roots = find_min_reachable_nodes(len(won), src[dst >= 0], dst[dst >= 0])
    labelled = won.select(_PRECINCT_WINNER_KEY).append_column(
        "region_id", won["precinct_id"].take(roots)
    )
    return labelled.append_column("region_size", pa.array(np.bincount(roots)[roots]))


def _label_regions_distributed(won: DataFrame) -> DataFrame:
    def build_node_id(shape_key: Column) -> Column:
        return concat_ws(" ", *CONTEST_KEY, shape_key, "winner")

    # Duplicates of a shape share one node, unless the shape is a single point and so has no border.
    shape_key = expr("if(touches is null, 'x' || hex(precinct_id), string(shape_id))")
    nodes = won.withColumn("node", build_node_id(shape_key))
    neighbours = nodes.withColumn("other_id", explode("touches")).filter(
        "other_id != shape_id"
    )
    candidate_edges = neighbours.select(
        "node", build_node_id(col("other_id")).alias("other")
    )
    existing_nodes = force_shuffle_join(nodes.selectExpr("node as other").distinct())
    regions = with_component_aggregates(
        nodes.select("node", *_PRECINCT_WINNER_KEY),
        "node",
        lookup(candidate_edges, existing_nodes, ["other"], "left_semi").distinct(),
        region_id=F.min("precinct_id"),
        region_size=count("*"),
    )
    return regions.drop("node")
