"""Spatial overlay of precinct maps, for comparing results across redistricting."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_element_at,
)

from tallyward.functions import measures
from tallyward.functions.shapes import point
from tallyward.functions.sweeps import common_area
from tallyward.operators.analysis.tallies import get_precinct_vote_rows
from tallyward.operators.common.blocks import id_block
from tallyward.operators.common.components import with_component_aggregates
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.relational import (
    computed_once,
    keep_first_per_group,
    lookup,
    force_shuffle_join,
)
from tallyward.operators.geography.spatial import (
    DeduplicatedShapes,
    digest,
    join_bounding_boxes,
    measure_shapes,
    join_points_in_polygons,
)
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    get_vintage_years,
    join_effective_boundary,
)
from tallyward.runtime import materialize, run_concurrently
from tallyward.schemas import CONTEST_KEY

# Overlaps below this share of the old shape are digitizing slivers, not real boundary changes.
MIN_OVERLAP_SHARE = 0.001
# Two precincts belong to the same stable area if their overlap covers this share of the smaller one.
MIN_LINK_SHARE = 0.05
# A precinct counts as contained in another if at least this share of its area is inside it.
MIN_CONTAINMENT_SHARE = 0.95


def overlaps(
    old: DataFrame, new: DataFrame, keys: list[str], min_area: Column
) -> DataFrame:
    """Return pairs of distinct shapes that match on `keys` and intersect by at least `min_area`.

    The output has old_id, new_id, overlap_area, old_area and new_area; `min_area` may reference the last two.
    Candidates come from a bounding-box join, and geometries are joined only to pairs that can still qualify.
    """

    def prefix_columns(shapes: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
        renamed = [
            column if column in keys else f"{column} as {prefix}_{column}"
            for column in columns
        ]
        return shapes.selectExpr(f"shape_id as {prefix}_id", *renamed)

    def overlap_extent(axis: str) -> Column:
        overlap_max = least(f"old_box.max_{axis}", f"new_box.max_{axis}")
        return overlap_max - greatest(f"old_box.min_{axis}", f"new_box.min_{axis}")

    box_columns = [*keys, "area", "box"]
    candidates = join_bounding_boxes(
        prefix_columns(old, "old", box_columns),
        prefix_columns(new, "new", box_columns),
        ("old_box", "new_box"),
        keys,
    )
    # Allow a small tolerance so that rounding errors do not exclude borderline pairs.
    may_qualify = 1.001 * overlap_extent("x") * overlap_extent("y") >= min_area
    pairs = candidates.filter(may_qualify).select(
        "old_id", "new_id", "old_area", "new_area"
    )
    for prefix, shapes in (("old", old), ("new", new)):
        pairs = lookup(
            pairs,
            force_shuffle_join(prefix_columns(shapes, prefix, ["shape"])),
            [f"{prefix}_id"],
            "inner",
        )
    overlap_area = least(common_area("old_shape", "new_shape"), "old_area", "new_area")
    measured = computed_once(pairs, overlap_area=overlap_area).drop(
        "old_shape", "new_shape"
    )
    return measured.filter(col("overlap_area") >= min_area)


def build_crosswalk(boundaries: DataFrame) -> DataFrame:
    """Build an area-weighted crosswalk from each precinct to the precincts of the next vintage."""
    shapes, years = _load_shapes_and_years(boundaries)
    intersections = _compute_consecutive_overlaps(
        shapes, years, MIN_OVERLAP_SHARE * col("old_area")
    )
    return shapes.for_all_copies(intersections, "old_id", "new_id").selectExpr(
        "old_id as old_geometry_id",
        "new_id as new_geometry_id",
        "overlap_area",
        "overlap_area / old_area as old_share",
        "overlap_area / new_area as new_share",
    )


def build_lineage(
    boundaries: DataFrame, min_containment: float = MIN_CONTAINMENT_SHARE
) -> DataFrame:
    """Classify how each positive-area boundary changed in the next vintage, with the share that kept its id.

    The successor is the new boundary with the largest overlap. Shares are rounded to six decimal places for
    comparison, and ties are broken by the highest id.
    """
    shapes, years = _load_shapes_and_years(boundaries)
    intersections = materialize(
        _compute_consecutive_overlaps(
            shapes, years, MIN_OVERLAP_SHARE * col("old_area")
        ).selectExpr(
            "old_id",
            "new_id",
            "overlap_area / old_area as old_share",
            "overlap_area / new_area as new_share",
        )
    )
    members_with_area = lookup(
        shapes.members, shapes.distinct.filter("area > 0"), ["shape_id"], "left_semi"
    )
    rows = materialize(
        boundaries.drop("geometry_wkt").join(members_with_area, "precinct_geometry_id")
    )

    same_id_shapes = rows.groupBy(
        "precinct_id", col("valid_from_year").alias("next_year")
    ).agg(max_by("shape_id", "precinct_geometry_id").alias("namesake_id"))
    same_id_shares = intersections.selectExpr(
        "old_id", "new_id as namesake_id", "old_share as same_id_share"
    )
    successors = keep_first_per_group(
        intersections, ["old_id"], [desc(F.round("old_share", 6)), desc("new_id")]
    )
    change_type_expr = f"""
        case when new_id is null then 'retired'
             when least(old_share, new_share) >= {min_containment} then if(new_id = namesake_id, 'kept', 'renumbered')
             when old_share >= {min_containment} then 'merged'
             when new_share >= {min_containment} then 'split'
             else 'redrawn' end as fate"""
    return (
        rows.withColumns({"old_id": col("shape_id"), "next_year": _next_vintage(years)})
        .filter("next_year is not null")
        .transform(lookup, same_id_shapes, ["precinct_id", "next_year"])
        .transform(lookup, same_id_shares, ["old_id", "namesake_id"])
        .transform(lookup, successors, ["old_id"])
        .selectExpr(
            "precinct_geometry_id",
            "precinct_id",
            "valid_from_year",
            change_type_expr,
            "new_id as successor_geometry_id",
            "coalesce(old_share, 0) as successor_share",
            "coalesce(same_id_share, 0) as same_id_share",
        )
    )


def find_stable_areas(boundaries: DataFrame) -> DataFrame:
    """Group the precincts of all vintages into the smallest areas that are stable across redistricting."""
    shapes, years = _load_shapes_and_years(boundaries)
    intersections = _compute_consecutive_overlaps(
        shapes, years, MIN_LINK_SHARE * least("old_area", "new_area")
    )
    overlap_edges = materialize(intersections.select("old_id", "new_id"))
    # Duplicates have identical overlaps, so they join their shape's component only if the shape has an edge.
    linked_shapes = overlap_edges.select(
        explode(array("old_id", "new_id")).alias("shape_id")
    ).distinct()
    duplicate_edges = lookup(shapes.members, linked_shapes, ["shape_id"], "left_semi")
    shapes_with_area = shapes.distinct.filter("area > 0").select(
        "shape_id", "valid_from_year"
    )
    areas = with_component_aggregates(
        lookup(shapes.members, shapes_with_area, ["shape_id"], "inner"),
        "precinct_geometry_id",
        overlap_edges.union(duplicate_edges),
        area_id=F.min("precinct_geometry_id"),
        member_count=count("*"),
        vintage_count=count_distinct("valid_from_year").cast("int"),
    )
    return areas.drop("shape_id", "valid_from_year")


def compute_weights_to_latest(boundaries: DataFrame) -> DataFrame:
    """Return the area share (`weight`) of each precinct_geometry_id in each latest precinct id (`target`)."""
    shapes, years = _load_shapes_and_years(boundaries)
    is_latest = col("valid_from_year") == max(years, default=None)
    rows = materialize(
        boundaries.drop("geometry_wkt").join(shapes.members, "precinct_geometry_id")
    )
    targets = keep_first_per_group(
        rows.filter(is_latest), ["precinct_id"], [desc("precinct_geometry_id")]
    )
    targets = targets.selectExpr(
        "precinct_geometry_id", "shape_id", "precinct_id as target"
    )
    sources = materialize(rows.join(targets, "precinct_geometry_id", "left_anti"))

    shapes_with_area = shapes.distinct.filter("area > 0")
    source_shapes = shapes_with_area.join(
        sources.select("shape_id").distinct(), "shape_id", "left_semi"
    )
    intersections = overlaps(
        source_shapes,
        shapes_with_area.filter(is_latest),
        [],
        MIN_OVERLAP_SHARE * col("old_area"),
    )
    intersections = lookup(
        intersections,
        targets.selectExpr("shape_id as new_id", "target"),
        ["new_id"],
        "inner",
    )
    weights = intersections.selectExpr(
        "old_id as shape_id", "target", "overlap_area / old_area as weight"
    )

    source_weights = lookup(sources, weights, ["shape_id"], "inner")
    identity_weights = lookup(
        targets,
        shapes_with_area.selectExpr("shape_id", "1d as weight"),
        ["shape_id"],
        "inner",
    )
    columns = ["precinct_geometry_id", "target", "weight"]
    return source_weights.select(*columns).union(identity_weights.select(*columns))


def reallocate_to_latest_vintage(
    results: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Reallocate each contest's votes to the precincts of the latest vintage, weighted by area.

    A result row is shuffled once per block of target precincts it overlaps, and only then split by precinct.
    """
    weights = build_effective_periods(boundaries).join(
        compute_weights_to_latest(boundaries), "precinct_geometry_id"
    )
    shares = materialize(
        weights.withColumn("target_block", expr(id_block("target")))
        .groupBy("precinct_id", "first_year", "last_year", "target_block")
        .agg(collect_list(struct("target", "weight")).alias("shares"))
    )

    def sum_weighted_votes(votes_with_shares: DataFrame) -> DataFrame:
        return (
            votes_with_shares.select("*", inline("shares"))
            .groupBy(
                *CONTEST_KEY,
                "target_block",
                col("target").alias("precinct_id"),
                "option_name",
            )
            .agg(expr("sum(option_votes * weight)").alias("estimated_votes"))
            .drop("target_block")
        )

    def transform_regular(rows: DataFrame) -> DataFrame:
        return sum_weighted_votes(
            join_effective_boundary(rows, shares, "inner").repartition(
                "election_id", "target_block"
            )
        )

    def transform_skewed(rows: DataFrame) -> DataFrame:
        return sum_weighted_votes(join_effective_boundary(rows, shares, "inner"))

    votes = get_precinct_vote_rows(results).withColumn("id_block", expr(id_block()))
    return transform_with_skew_handling(
        votes, ["election_id", "id_block"], transform_regular, transform_skewed
    )


def join_by_centroid(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each positive-area row once per vintage, with the boundary containing its centroid, if any."""
    rows = rows.filter("geometry_wkt is not null").withColumn(
        "outline", digest("geometry_wkt")
    )
    measured = measure_shapes(
        rows.select("outline", "geometry_wkt").distinct(), "outline"
    ).filter("area > 0")
    centroid = point(col("centroid_lon"), col("centroid_lat")).alias("point")
    centroids, (shapes, years) = run_concurrently(
        rows.sparkSession,
        lambda: materialize(measured.select("outline", centroid)),
        lambda: _load_shapes_and_years(boundaries),
    )
    join_keys = ["outline", "valid_from_year"]
    matches = keep_first_per_group(
        join_points_in_polygons(centroids, shapes.distinct, []),
        join_keys,
        [desc("shape_id")],
    )
    outline_vintages = centroids.select(
        "outline", explode(lit(years).cast("array<int>")).alias("valid_from_year")
    )
    located = outline_vintages.join(matches, join_keys, "left").selectExpr(
        *join_keys, "shape_id as precinct_geometry_id", "precinct_id"
    )
    return lookup(rows, located, ["outline"], "inner").drop("outline")


def _load_shapes_and_years(boundaries: DataFrame) -> list:
    return run_concurrently(
        boundaries.sparkSession,
        lambda: DeduplicatedShapes.of(
            boundaries, area=measures.area("shape"), box=measures.bounding_box("shape")
        ),
        lambda: get_vintage_years(boundaries),
    )


def _next_vintage(years: list[int]) -> Column:
    next_year_map = create_map(
        *[lit(year) for pair in pairwise(years) for year in pair]
    ).cast("map<int, int>")
    return try_element_at(next_year_map, "valid_from_year")


def _compute_consecutive_overlaps(
    shapes: DeduplicatedShapes, years: list[int], min_area: Column
) -> DataFrame:
    """Compute `overlaps` between each vintage and the next."""
    shapes_with_area = shapes.distinct.filter("area > 0")
    shifted = shapes_with_area.withColumn("valid_from_year", _next_vintage(years))
    return overlaps(
        shifted.filter("valid_from_year is not null"),
        shapes_with_area,
        ["valid_from_year"],
        min_area,
    )
