"""Global (Moran, 1950) and local (Anselin, 1995) spatial autocorrelation of precinct turnout.

Precincts that share a shape are first aggregated into one location to avoid enumerating precinct pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyward.operators.analysis.turnout import election_years, precinct_turnout
from tallyward.operators.common.relational import lookup
from tallyward.operators.geography.neighbourhoods import PrecinctGraph
from tallyward.runtime import materialize
from tallyward.schemas import ELECTION_PRECINCT_KEY

_LOCATION_KEYS = ["election_id", "shape_id"]


def morans_i(results: DataFrame, graph: PrecinctGraph) -> DataFrame:
    """Compute global Moran's I of turnout per election. Positive values mean that neighbours are similar."""
    precincts = _join_turnout_to_shapes(results, graph)
    election_stats = _compute_moments(precincts)
    locations = (
        lookup(precincts, election_stats, ["election_id"], "inner")
        .groupBy(*_LOCATION_KEYS)
        .agg(
            expr("count(*) as units"),
            expr("sum(turnout - mean) as z"),
            expr("sum((turnout - mean) * (turnout - mean)) as z_squared"),
        )
    )
    edge_stats = (
        graph.link(locations, "units", "z")
        .withColumn("within", expr("shape_id = other_id"))
        .groupBy("election_id")
        .agg(
            expr(
                "sum(if(within, units * (units - 1) div 2, units * other_units)) as links"
            ),
            expr("sum(if(within, (z * z - z_squared) / 2, z * other_z)) as products"),
        )
    )
    return election_stats.join(edge_stats, "election_id", "left").selectExpr(
        "election_id",
        "precinct_count",
        "coalesce(links, 0) as link_count",
        "try_divide(products, links * variance) as morans_i",
    )


def find_hot_spots(
    results: DataFrame, graph: PrecinctGraph, threshold: float
) -> DataFrame:
    """Return precincts whose absolute local Moran's I exceeds `threshold`, classified by `pattern`."""
    precincts = _join_turnout_to_shapes(results, graph)
    locations = precincts.groupBy(*_LOCATION_KEYS).agg(
        count("*").alias("units"), F.sum("turnout").alias("total")
    )
    # Every location has a self-loop, so each precinct must be subtracted from its own neighbour totals.
    neighbour_stats = (
        graph.both_ways()
        .link(locations, "units", "total")
        .groupBy(*_LOCATION_KEYS)
        .agg(
            expr("sum(other_units) - 1 as neighbour_count"),
            expr("sum(other_total) as around"),
        )
    )
    pattern_sql = """
        case when local_i > 0 then if(turnout > mean, 'hot_spot', 'cold_spot')
             else if(turnout > mean, 'high_outlier', 'low_outlier') end as pattern"""
    return (
        lookup(precincts, neighbour_stats, _LOCATION_KEYS, "inner")
        .transform(lookup, _compute_moments(precincts), ["election_id"], "inner")
        .selectExpr(
            "*", "try_divide(around - turnout, neighbour_count) as neighbour_turnout"
        )
        .selectExpr(
            "*",
            "try_divide((turnout - mean) * (neighbour_turnout - mean), variance) as local_i",
        )
        .filter(F.abs("local_i") > threshold)
        .selectExpr(
            *ELECTION_PRECINCT_KEY,
            "turnout",
            "neighbour_count",
            "neighbour_turnout",
            "local_i",
            pattern_sql
        )
    )


def _join_turnout_to_shapes(results: DataFrame, graph: PrecinctGraph) -> DataFrame:
    turnout_with_year = lookup(
        precinct_turnout(results), election_years(results), ["election_id"], "inner"
    )
    return materialize(
        graph.place(turnout_with_year).select(*_LOCATION_KEYS, "precinct_id", "turnout")
    )


def _compute_moments(precincts: DataFrame) -> DataFrame:
    """Return `precinct_count`, `mean` and `variance` per election. Variance is null if all turnouts are equal."""
    return precincts.groupBy("election_id").agg(
        expr("count(*) as precinct_count"),
        expr("avg(turnout) as mean"),
        expr("if(min(turnout) < max(turnout), var_pop(turnout), null) as variance"),
    )
