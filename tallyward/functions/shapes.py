"""Convert shapes between nested arrays, WKT and GeoJSON.

A shape is an array of polygons, a polygon is an array of rings with the exterior ring first, and a ring is
a closed array of at least four (x, y) points, longitude first. Anything else is parsed as null.
"""

from collections.abc import Callable
from math import inf, nan

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    arrays_zip,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    lit,
    named_struct,
    regexp_extract_all,
    rlike,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tallyward.functions.arrays import let
from tallyward.functions.json_text import read_json
from tallyward.functions.numbers import DECIMAL_PATTERN

RING_TYPE = "array<struct<x: double, y: double>>"
SHAPE_TYPE = f"array<array<{RING_TYPE}>>"
GEOJSON_TYPES = ["Polygon", "MultiPolygon"]


def _bracketed_list_pattern(item_pattern: str) -> str:
    return rf"\(\s*+{item_pattern}(?:\s*+,\s*+{item_pattern})*+\s*+\)"


_POLYGON_PATTERN = _bracketed_list_pattern(
    _bracketed_list_pattern(rf"{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}")
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON_PATTERN}|MULTIPOLYGON\s*+{_bracketed_list_pattern(_POLYGON_PATTERN)})\s*+\z"
_WKT_POINT_PATTERN = r"([-+.0123456789eE]+)\s+([-+.0123456789eE]+)"


def point(x: Column, y: Column) -> Column:
    return named_struct(lit("x"), x, lit("y"), y)


def map_rings(shape: Column | str, func: Callable[..., Column]) -> Column:
    """Apply `func` to every ring. `func` may also take the ring's index within its polygon."""
    return transform(shape, lambda polygon: transform(polygon, func))


def flatten_points(shape: Column | str) -> Column:
    return flatten(flatten(shape))


def point_count(shape: Column | str) -> Column:
    """Count the points in a shape, including each ring's closing point."""
    return array_size(flatten_points(shape))


def valid_shape_or_null(polygons: Column) -> Column:
    """Return `polygons` if they form a valid shape, otherwise null."""

    def is_valid_ring(ring: Column) -> Column:
        is_closed = get(ring, 0) == try_element_at(ring, lit(-1))
        # A missing coordinate makes this null, which also fails validation.
        is_finite = ~arrays_overlap(concat(ring.x, ring.y), lit([-inf, inf, nan]))
        return (size(ring) >= 4) & is_closed & is_finite

    def non_empty_forall(
        items: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return (size(items) > 0) & forall(items, predicate)

    return let(
        polygons,
        lambda shape: when(
            non_empty_forall(
                shape, lambda rings: non_empty_forall(rings, is_valid_ring)
            ),
            shape,
        ),
    )


def shape_from_wkt(wkt: Column | str) -> Column:
    """Parse a 2-D WKT POLYGON or MULTIPOLYGON into a shape."""

    def parse_ring(text: Column) -> Column:
        xs, ys = (
            regexp_extract_all(text, lit(_WKT_POINT_PATTERN), n).cast("array<double>")
            for n in (1, 2)
        )
        return arrays_zip(xs.alias("x"), ys.alias("y"))

    def parse_polygon(text: Column) -> Column:
        return transform(split(text, r"\)\s*,"), parse_ring)

    return when(
        rlike(wkt, lit(_WKT_PATTERN)),
        valid_shape_or_null(transform(split(wkt, r"\)\s*\)\s*,"), parse_polygon)),
    )


def is_multi_wkt(wkt: Column | str) -> Column:
    return rlike(wkt, lit(r"(?i)\A\s*MULTI"))


def geojson_positions(geometry_type: Column, coordinates: Column) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon coordinates, normalizing both to MultiPolygon nesting."""
    multipolygon_json = when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    ).when(geometry_type == "MultiPolygon", coordinates)
    return read_json(multipolygon_json, "array<array<array<array<double>>>>")


def polygons_from_positions(
    positions: Column | str, drop_heights: bool = False
) -> Column:
    """Convert GeoJSON positions to polygons without validating the shape.

    Points that are not 2-D become null. With `drop_heights`, any extra dimensions are dropped first.
    """

    def to_point(coords: Column) -> Column:
        is_valid = size(coords) >= 2 if drop_heights else size(coords) == 2
        return when(is_valid, point(get(coords, 0), get(coords, 1)))

    return map_rings(positions, lambda ring: transform(ring, to_point))


def shape_to_wkt(shape: Column | str, is_multi: Column) -> Column:
    """Serialize a shape as WKT at full precision. `is_multi` may be false only for a single-polygon shape."""
    body = _serialize_shape(
        shape, is_multi, ("(", ", ", ")"), lambda p: concat_ws(" ", p.x, p.y)
    )
    return concat(when(is_multi, "MULTIPOLYGON ").otherwise("POLYGON "), body)


def shape_to_geojson(shape: Column | str, is_multi: Column) -> Column:
    """Serialize a shape as a GeoJSON geometry object, following the same rules as `shape_to_wkt`."""

    def format_point(p: Column) -> Column:
        return concat(lit("["), concat_ws(",", p.x, p.y), lit("]"))

    prefix = when(is_multi, '{"type":"MultiPolygon"').otherwise('{"type":"Polygon"')
    coordinates = _serialize_shape(shape, is_multi, ("[", ",", "]"), format_point)
    return concat(prefix, lit(',"coordinates":'), coordinates, lit("}"))


def _serialize_shape(
    shape: Column | str,
    is_multi: Column,
    delimiters: tuple[str, str, str],
    format_point: Callable[[Column], Column],
) -> Column:
    left, separator, right = delimiters

    def format_list(
        items: Column | str, format_item: Callable[[Column], Column]
    ) -> Column:
        return concat(
            lit(left), array_join(transform(items, format_item), separator), lit(right)
        )

    def format_polygon(rings: Column) -> Column:
        return format_list(rings, lambda ring: format_list(ring, format_point))

    return when(is_multi, format_list(shape, format_polygon)).otherwise(
        format_polygon(get(shape, 0))
    )
