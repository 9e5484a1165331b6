"""Boundary parsing, geometry measurements and spatial joins."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    inline,
    lit,
    sha2,
    try_element_at,
    unhex,
    xxhash64,
)

from tallyward.functions import measures
from tallyward.functions.numbers import share
from tallyward.functions.shapes import shape_from_wkt
from tallyward.operators.common.relational import (
    computed_once,
    keep_first_per_group,
    lookup,
    force_shuffle_join,
)
from tallyward.runtime import materialize

# Grid cells are 2^level wide: half a millimetre at the finest level, and 8 times wider at each step up.
_FINEST_LEVEL = -27
_LEVEL_STEP = 3

_EDGES_PER_CHUNK = 256


def with_shape(rows: DataFrame) -> DataFrame:
    """Add a `shape` column parsed from geometry_wkt, or null if it cannot be parsed."""
    return computed_once(rows, shape=shape_from_wkt("geometry_wkt"))


def parse_shapes(rows: DataFrame) -> DataFrame:
    """Parse geometry_wkt into `shape`, dropping rows that cannot be parsed."""
    return with_shape(rows).filter("shape is not null")


def digest(*columns: str) -> Column:
    """Return a SHA-256 hash of `columns`, used as a compact deduplication key for long text."""
    return unhex(sha2(concat_ws(" ", *columns), 256))


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode `shape` into one row per `ring`, with polygon_no and ring_no."""
    polygons = shapes.selectExpr(
        "* except (shape)", "posexplode(shape) as (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        "* except (polygon)", "posexplode(polygon) as (ring_no, ring)"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per edge, with its `start` and `end` points."""
    edges_expr = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))"
    )
    return rings.selectExpr("* except (ring)", f"inline({edges_expr}) as (start, end)")


def measure_shapes(rows: DataFrame, key: str = "precinct_geometry_id") -> DataFrame:
    """Compute counts, area, perimeter, centroid, compactness and bounding box for each row with a shape."""
    # Exterior rings add area and holes subtract it, regardless of winding order.
    sign = expr("signum(signed_area) * if(ring_no = 0, 1, -1)")
    area = F.sum(sign * col("signed_area"))
    perimeter = F.sum("length")
    return (
        _measure_rings(parse_shapes(rows).select(key, "shape"), key)
        .groupBy(key)
        .agg(
            expr("int(count_if(ring_no = 0)) as polygon_count"),
            expr("int(count_if(ring_no > 0)) as hole_count"),
            expr("int(sum(edges + 1)) as point_count"),
            area.alias("area"),
            perimeter.alias("perimeter"),
            share(F.sum(sign * expr("moment_x + x0 * signed_area")), area).alias(
                "centroid_lon"
            ),
            share(F.sum(sign * expr("moment_y + y0 * signed_area")), area).alias(
                "centroid_lat"
            ),
            measures.compactness(area, perimeter).alias("compactness"),
            *[F.min(name).alias(name) for name in ("min_lon", "min_lat")],
            *[F.max(name).alias(name) for name in ("max_lon", "max_lat")],
        )
    )


def _measure_rings(shapes: DataFrame, key: str) -> DataFrame:
    """Aggregate per-ring measurements using a triangle fan from the ring's first point, (x0, y0)."""
    rings = explode_rings(shapes).selectExpr("*", "ring[0].x as x0", "ring[0].y as y0")
    return (
        explode_edges(rings)
        .selectExpr(
            "*",
            "start.x - x0 as ax",
            "start.y - y0 as ay",
            "end.x - x0 as bx",
            "end.y - y0 as by",
        )
        .selectExpr("*", "(ax * by - bx * ay) / 2 as triangle")
        .groupBy(key, "polygon_no", "ring_no", "x0", "y0")
        .agg(
            expr("count(*) as edges"),
            expr("sum(triangle) as signed_area"),
            expr("sum(triangle * (ax + bx)) / 3 as moment_x"),
            expr("sum(triangle * (ay + by)) / 3 as moment_y"),
            expr("sum(hypot(bx - ax, by - ay)) as length"),
            expr("min(end.x) as min_lon"),
            expr("min(end.y) as min_lat"),
            expr("max(end.x) as max_lon"),
            expr("max(end.y) as max_lat"),
        )
    )


@dataclass(frozen=True)
class DeduplicatedShapes:
    """Boundaries deduplicated by shape, so that geometry operations run once per distinct shape.

    `distinct` has one row per vintage and shape: shape_id, precinct_id, valid_from_year and shape. Its ids
    come from the duplicate with the highest precinct_geometry_id. `members` maps the precinct_geometry_id
    of every row that has a shape to its shape_id.
    """

    distinct: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, boundaries: DataFrame, **extra_columns: Column) -> Self:
        """Deduplicate `boundaries`, adding `extra_columns` derived from the shape to `distinct`."""
        with_geometry = boundaries.filter("geometry_wkt is not null")
        rows = with_geometry.withColumn(
            "digest", digest("valid_from_year", "geometry_wkt")
        )
        distinct = materialize(
            parse_shapes(
                keep_first_per_group(rows, ["digest"], [desc("precinct_geometry_id")])
            ).select(
                col("precinct_geometry_id").alias("shape_id"),
                "digest",
                "precinct_id",
                "valid_from_year",
                "shape",
                *[column.alias(name) for name, column in extra_columns.items()],
            )
        )
        members = lookup(
            rows, distinct.select("digest", "shape_id"), ["digest"], "inner"
        )
        return cls(
            distinct.drop("digest"), members.select("precinct_geometry_id", "shape_id")
        )

    def for_all_copies(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        """Expand `rows` to all duplicates, replacing each shape_id in `id_columns` with precinct_geometry_id."""
        for column in id_columns:
            by_shape = rows.withColumnRenamed(column, "_shape")
            members = self.members.toDF(column, "_shape")
            rows = lookup(by_shape, members, ["_shape"], "inner").select(*rows.columns)
        return rows


def join_bounding_boxes(
    left: DataFrame, right: DataFrame, box_columns: tuple[str, str], keys: list[str]
) -> DataFrame:
    """Join rows that match on `keys` and whose boxes touch or overlap, once per pair. Reads both inputs twice.

    Each box is assigned to a grid level by size, and pairs are equi-joined on the cell in the larger box's
    grid. This supports boxes of very different sizes without tuning a cell size.
    """
    left_box, right_box = box_columns
    levels = left.select(lit(True), _grid_level(left_box)).union(
        right.select(lit(False), _grid_level(right_box))
    )
    # Safe to collect: at most one row per join side and grid level.
    used_levels = levels.distinct().collect()
    left_grids = defaultdict(set)
    right_grids = defaultdict(set)
    for left_level in (level for is_left, level in used_levels if is_left):
        for right_level in (level for is_left, level in used_levels if not is_left):
            # Keying on which side is larger prevents duplicate matches between small boxes in coarser grids.
            grid = max(left_level, right_level), left_level >= right_level
            left_grids[left_level].add(grid)
            right_grids[right_level].add(grid)

    def overlap_starts_in_cell(axis: str) -> Column:
        """Deduplicate pairs by matching only in the cell where the boxes' intersection starts."""
        overlap_min = f"greatest({left_box}.min_{axis}, {right_box}.min_{axis})"
        overlap_max = f"least({left_box}.max_{axis}, {right_box}.max_{axis})"
        return expr(
            f"{overlap_min} <= {overlap_max} and _{axis} = {_cell(overlap_min)}"
        )

    cell_columns = ["_x", "_y", "_size", "_left_is_larger"]
    # A single hashed join key sorts much faster than the composite key.
    cell_id = xxhash64(*cell_columns, *keys)
    left_cells = _explode_grid_cells(left, left_box, left_grids).withColumn(
        "_cell", cell_id
    )
    right_cells = (
        _explode_grid_cells(right, right_box, right_grids)
        .withColumn("_cell", cell_id)
        .drop(*cell_columns, *keys)
    )
    pairs = left_cells.join(force_shuffle_join(right_cells), "_cell")
    return pairs.filter(overlap_starts_in_cell("x") & overlap_starts_in_cell("y")).drop(
        "_cell", *cell_columns
    )


def join_points_in_polygons(
    points: DataFrame, shapes: DataFrame, keys: list[str]
) -> DataFrame:
    """Join `points` to the `shapes` that match on `keys` and contain `point`. Rows of `points` must be unique.

    Uses ray casting: a point is inside if an eastward ray crosses the shape's rings an odd number of times.
    """
    point_boxes = points.withColumn("spot", measures.box_around(col("point"), 0))
    candidates = join_bounding_boxes(
        point_boxes, shapes.select(*keys, "shape_id", "box"), ("spot", "box"), keys
    )
    chunked_shapes = force_shuffle_join(
        _split_rings_into_chunks(shapes.drop(*keys, "box"))
    )
    pairs = lookup(
        candidates.drop("spot", "box"), chunked_shapes, ["shape_id"], "inner"
    )
    chunks_in_y_range = pairs.selectExpr("*", "inline(stretches)").filter(
        "point.y between south and north"
    )
    start, end, point = map(col, ("start", "end", "point"))
    ends_above = end.y > point.y
    crosses_ray = ((start.y > point.y) != ends_above) & (
        (measures.turn(start, end, point) > 0) == ends_above
    )
    crossings = (
        explode_edges(chunks_in_y_range)
        .filter(crosses_ray)
        .groupBy(pairs.drop("stretches").columns)
    )
    return crossings.count().filter("count % 2 = 1").drop("count")


def _split_rings_into_chunks(shapes: DataFrame) -> DataFrame:
    """Replace `shape` with `stretches`, an array of `ring` chunks with their south and north bounds."""
    chunks_expr = f"""
        flatten(transform(flatten(shape), ring ->
            transform(sequence(1, size(ring) - 1, {_EDGES_PER_CHUNK}),
                      start -> slice(ring, start, {_EDGES_PER_CHUNK} + 1))))"""
    chunk_struct = "struct(piece as ring, array_min(piece.y) as south, array_max(piece.y) as north)"
    return shapes.selectExpr(
        "* except (shape)",
        f"transform({chunks_expr}, piece -> {chunk_struct}) as stretches",
    )


def _grid_level(box: str) -> Column:
    extent = f"greatest({box}.max_x - {box}.min_x, {box}.max_y - {box}.min_y, pow(2, {_FINEST_LEVEL}))"
    return expr(
        f"int(rint(least(log2({extent}), 1020) / {_LEVEL_STEP})) * {_LEVEL_STEP}"
    )


def _cell(coordinate: str) -> str:
    return f"floor({coordinate} / _size)"


def _explode_grid_cells(
    rows: DataFrame, box: str, grids: dict[int, set[tuple[int, bool]]]
) -> DataFrame:
    """Explode each row into the cells its box covers, in each of the `grids` listed for the box's level."""
    entries = ", ".join(
        f"{box_level}, array({', '.join(f'(pow(2, {level}), {left_is_larger})' for level, left_is_larger in sorted(join_grids))})"
        for box_level, join_grids in grids.items()
    )
    grid_type = "struct<_size double, _left_is_larger boolean>"
    grids_by_level = expr(f"cast(map({entries}) as map<int, array<{grid_type}>>)")
    exploded = rows.select(
        "*", inline(try_element_at(grids_by_level, _grid_level(box)))
    )
    for axis in "xy":
        cell_range = (
            f"sequence({_cell(f'{box}.min_{axis}')}, {_cell(f'{box}.max_{axis}')})"
        )
        exploded = exploded.selectExpr("*", f"explode({cell_range}) as _{axis}")
    return exploded
