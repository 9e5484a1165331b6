"""Boundary simplification for web maps that keeps shared borders aligned.

Junctions are pinned, along with enough extra vertices to keep at least a triangle per ring. Rings of a vintage
share the same vertices between two pins, so each ring can be simplified independently with consistent results.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyward.functions import measures
from tallyward.functions.arrays import let
from tallyward.functions.outlines import thin_ring
from tallyward.functions.shapes import is_multi_wkt, shape_to_wkt
from tallyward.operators.common.relational import (
    computed_once,
    lookup,
    force_shuffle_join,
)
from tallyward.operators.geography.spatial import explode_rings, parse_shapes
from tallyward.runtime import materialize

# In degrees: about 50 metres.
SIMPLIFY_TOLERANCE = 0.0005

_RING_KEY = ["precinct_geometry_id", "polygon_no", "ring_no"]
_VERTEX_KEY = ["x", "y", "valid_from_year"]


def simplify(boundaries: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """Simplify rings to within `tolerance`, keeping or dropping each vertex consistently across a vintage."""
    rings = materialize(_extract_open_rings(boundaries))
    vertices = _explode_vertices(rings)
    junction_pins = materialize(
        _find_pinned_indexes(vertices, _find_junctions(vertices))
    )
    pinned_points = expr("sort_array(array_distinct(transform(pins, i -> ring[i])))")
    corners = (
        computed_once(
            rings.join(force_shuffle_join(junction_pins), _RING_KEY, "left"),
            fixed=pinned_points,
        )
        .filter("fixed is null or size(fixed) < 3")
        .select(
            "valid_from_year", inline(_spanning_triangle(col("ring"), col("fixed")))
        )
    )
    corner_pins = _find_pinned_indexes(vertices, corners.distinct()).withColumnRenamed(
        "pins", "more_pins"
    )
    pinned = (
        rings.join(force_shuffle_join(junction_pins), _RING_KEY, "left")
        .join(force_shuffle_join(corner_pins), _RING_KEY, "left")
        .withColumn(
            "pins",
            expr("concat(coalesce(pins, array()), coalesce(more_pins, array()))"),
        )
    )
    return _assemble_boundaries(
        computed_once(pinned, kept=thin_ring("ring", "pins", tolerance))
    )


def _extract_open_rings(boundaries: DataFrame) -> DataFrame:
    """Return each `ring` without closing or consecutive duplicate points, and its original `points` count."""
    shapes = parse_shapes(boundaries).select(
        "precinct_geometry_id",
        "valid_from_year",
        is_multi_wkt("geometry_wkt").alias("is_multi"),
        "shape",
    )
    open_ring_expr = """
        if(forall(ring, p -> p = ring[0]),
           slice(ring, 1, 1),
           filter(ring, (p, i) -> p != get(ring, i + 1))) as ring"""
    return explode_rings(shapes).selectExpr(
        "* except (ring)", "size(ring) as points", open_ring_expr
    )


def _explode_vertices(rings: DataFrame) -> DataFrame:
    """Return one row per vertex with its `index`, x, y and adjacent vertices (`before` and `after`)."""
    shifted = rings.selectExpr(
        "*",
        "concat(slice(ring, -1, 1), slice(ring, 1, size(ring) - 1)) as before",
        "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)) as after",
    )
    explode_expr = "posexplode(arrays_zip(before, ring, after)) as (index, at)"
    exploded = shifted.selectExpr(*_RING_KEY, "valid_from_year", explode_expr)
    return exploded.selectExpr("* except (at)", "at.ring.*", "at.before", "at.after")


def _find_junctions(vertices: DataFrame) -> DataFrame:
    """Find vertices whose neighbours differ between occurrences, or where a ring reverses direction."""
    neighbour_hash = expr("xxhash64(least(before, after), greatest(before, after))")
    is_junction = (F.min(neighbour_hash) != F.max(neighbour_hash)) | expr(
        "bool_or(before = after)"
    )
    return (
        vertices.groupBy(*_VERTEX_KEY)
        .agg(is_junction.alias("is_junction"))
        .filter("is_junction")
    )


def _find_pinned_indexes(vertices: DataFrame, pinned_points: DataFrame) -> DataFrame:
    """Collect the indexes of each ring's vertices that match `pinned_points` into `pins`."""
    pinned = lookup(vertices, pinned_points, _VERTEX_KEY, "left_semi")
    return pinned.groupBy(*_RING_KEY).agg(collect_list("index").alias("pins"))


def _spanning_triangle(ring: Column, pinned_points: Column) -> Column:
    """Select three widely spaced vertices of a ring, starting with its `pinned_points` (at most two)."""

    def argmax(score: Callable[[Column], Column]) -> Column:
        scored = transform(
            ring, lambda p: struct(score(p).alias("score"), p.alias("point"))
        )
        return array_max(scored).point

    def find_third_vertex(a: Column, b: Column) -> Column:
        return argmax(
            lambda p: when((p != a) & (p != b), F.abs(measures.turn(a, b, p)))
        )

    def build_triangle(a: Column) -> Column:
        second_vertex = coalesce(
            get(pinned_points, 1), argmax(lambda p: measures.distance(a, p))
        )
        return let(second_vertex, lambda b: array(a, b, find_third_vertex(a, b)))

    return let(coalesce(get(pinned_points, 0), array_min(ring)), build_triangle)


def _assemble_boundaries(simplified_rings: DataFrame) -> DataFrame:
    """Close each simplified ring (`kept`) and reassemble the rings into one geometry per boundary."""
    closed_ring = expr(
        "concat(kept, array_repeat(kept[0], greatest(1, 4 - size(kept)))) as ring"
    )
    boundaries = simplified_rings.groupBy("precinct_geometry_id", "is_multi").agg(
        F.sum("points").cast("int").alias("points_before"),
        sort_array(collect_list(struct("polygon_no", "ring_no", closed_ring))).alias(
            "rings"
        ),
    )
    shape_expr = "transform(array_distinct(rings.polygon_no), n -> filter(rings, r -> r.polygon_no = n).ring)"
    return computed_once(boundaries, shape=expr(shape_expr)).select(
        "precinct_geometry_id",
        "points_before",
        size(flatten("rings.ring")).alias("points_after"),
        shape_to_wkt("shape", col("is_multi")).alias("geometry_wkt"),
    )
