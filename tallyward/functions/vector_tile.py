"""Vectorized column functions for encoding Mapbox Vector Tiles (MVT), version 2.1."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyward.functions.arrow_arrays import as_complex, as_points, cross, nest, unnest
from tallyward.functions.shapes import RING_TYPE

# Tile size in tile units, and the buffer around each tile that keeps strokes continuous across edges.
EXTENT = 4096
MARGIN = 64

# Constants from the MVT spec: version, geometry type, drawing commands and protobuf field numbers.
_VERSION = 2
_POLYGON = 3
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_DOUBLE = 1, 3

_ROUNDING_TOLERANCE = 1e-6


def clip_to_tile(web_polygon: Column | str, tile: Column) -> Column:
    """Clip a polygon to a (zoom, x, y) tile plus its margin, returning null if they do not intersect.

    Uses web map coordinates normalized to [0, 1]. The returned rings may not repeat their first point.
    """

    @arrow_udf(f"array<{RING_TYPE}>")
    def clip(polygons: pa.Array, tiles: pa.Array) -> pa.Array:
        rings, polygon_ids = unnest(polygons)
        vertices, ring_ids = unnest(rings)
        scale, origin = (
            per_tile[polygon_ids] for per_tile in _compute_tile_transforms(tiles)
        )
        points = (
            as_complex(vertices) * scale[ring_ids]
            - origin[ring_ids]
            - EXTENT / 2 * (1 + 1j)
        )
        # Rotate by 90 degrees on each pass so that every tile edge is clipped as the east edge.
        for _ in range(4):
            points, ring_ids = _clip_to_half_plane(
                points * 1j, ring_ids, EXTENT / 2 + MARGIN
            )

        areas = np.abs(_ring_areas(points, ring_ids, len(rings))) * np.where(
            _is_run_start(polygon_ids), 1, -1
        )
        is_inside = (
            np.maximum(abs(points.real), abs(points.imag))
            < EXTENT / 2 + MARGIN - _ROUNDING_TOLERANCE
        )
        is_visible = (
            np.bincount(polygon_ids, areas, len(polygons)) > _ROUNDING_TOLERANCE
        )
        is_visible[polygon_ids[ring_ids[is_inside]]] = True
        points = (points + EXTENT / 2 * (1 + 1j) + origin[ring_ids]) / scale[ring_ids]
        clipped = _group_into_lists(
            _group_into_lists(as_points(points), ring_ids, len(rings)),
            polygon_ids,
            len(polygons),
        )
        return clipped.take(pa.array(np.arange(len(polygons)), mask=~is_visible))

    return clip(web_polygon, tile)


def encode_geometry(web_shape: Column | str, tile: Column) -> Column:
    """Encode an already clipped shape as drawing commands. The result is empty if rounding leaves no area."""

    @arrow_udf("binary")
    def encode(shapes: pa.Array, tiles: pa.Array) -> pa.Array:
        polygons, shape_ids = unnest(shapes)
        rings, polygon_ids = unnest(polygons)
        vertices, ring_ids = unnest(rings)
        shape_ids = shape_ids[polygon_ids]
        scale, origin = (
            per_tile[shape_ids[ring_ids]]
            for per_tile in _compute_tile_transforms(tiles)
        )
        points = np.round(as_complex(vertices) * scale - origin)

        areas = _ring_areas(points, ring_ids, len(rings))
        is_exterior = _is_run_start(polygon_ids)
        is_visible = (areas != 0) & (areas[is_exterior] != 0)[
            np.cumsum(is_exterior) - 1
        ]
        indices = np.flatnonzero(
            is_visible[ring_ids] & (points != points[_previous_point_indices(ring_ids)])
        )
        # Enforce winding order: exterior rings must have a positive area and holes a negative one.
        direction = np.where((areas > 0) == is_exterior, 1, -1)[ring_ids[indices]]
        indices = indices[np.lexsort([direction * indices, ring_ids[indices]])]
        return _encode_drawing_commands(
            points[indices],
            ring_ids[indices],
            shape_ids[ring_ids[indices]],
            len(shapes),
        )

    return encode(web_shape, tile)


def encode_features(
    features: Column | str, key_offset: Column, value_offset: Column
) -> Column:
    """Encode one chunk of a layer: a list of features and the keys and values they reference.

    A feature has a `geometry` from `encode_geometry`, and `properties` with a `name` and either a `text` or
    a `number`. Features reference keys and values by index, so `key_offset` and `value_offset` must give
    the number of key and value entries written by the preceding chunks.
    """

    @arrow_udf("binary")
    def encode(
        chunks: pa.Array, key_offsets: pa.Array, value_offsets: pa.Array
    ) -> pa.Array:
        flat_features, chunk_ids = unnest(chunks)
        properties, feature_ids = unnest(flat_features.field("properties"))
        names, texts, numbers = properties.flatten()
        doubles = pa.array(
            numbers.fill_null(0).to_numpy().astype("<f8").view("S8"), pa.binary(8)
        )
        values = pc.coalesce(
            _encode_field(_VALUE_STRING, texts),
            _concat_binary(bytes([_VALUE_DOUBLE << 3 | 1]), doubles),
        )
        key_indices, keys = _dictionary_encode_entries(
            _encode_field(_LAYER_KEY, names), chunk_ids[feature_ids], key_offsets
        )
        value_indices, values = _dictionary_encode_entries(
            _encode_field(_LAYER_VALUE, values), chunk_ids[feature_ids], value_offsets
        )

        tags = _concat_by_group(
            _concat_binary(
                _encode_varints(key_indices), _encode_varints(value_indices)
            ),
            feature_ids,
            len(flat_features),
        )
        geometries = _encode_field(_FEATURE_GEOMETRY, flat_features.field("geometry"))
        encoded = _concat_binary(
            _encode_field(_FEATURE_TAGS, tags),
            _number(_FEATURE_TYPE, _POLYGON),
            geometries,
        )
        return _concat_binary(
            _concat_by_group(
                _encode_field(_LAYER_FEATURE, encoded), chunk_ids, len(chunks)
            ),
            keys,
            values,
        )

    return encode(features, key_offset, value_offset)


def encode_tile(layer_name: str, chunks: Column | str) -> Column:
    """Encode a single-layer tile from an ordered array of `encode_features` chunks."""

    @arrow_udf("binary")
    def encode(layers: pa.Array) -> pa.Array:
        name = _encode_field(_LAYER_NAME, pa.array([layer_name]))[0].as_py()
        header = (
            _number(_LAYER_VERSION, _VERSION) + name + _number(_LAYER_EXTENT, EXTENT)
        )
        return _encode_field(
            _TILE_LAYER,
            _concat_binary(header, _concat_by_group(*unnest(layers), len(layers))),
        )

    return encode(chunks)


def _compute_tile_transforms(tiles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's scale (tile units per web map unit) and north-west origin in tile units."""
    zoom, x, y = (field.to_numpy() for field in tiles.flatten())
    return EXTENT * 2.0**zoom, EXTENT * (x + 1j * y)


def _clip_to_half_plane(
    points: np.ndarray, ring_ids: np.ndarray, max_x: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Sutherland-Hodgman pass: emit each edge's boundary intersection, and its endpoint if inside."""
    prev_points = points[_previous_point_indices(ring_ids)]
    signed_distance = points.real - max_x
    crosses = (signed_distance > 0) != (prev_points.real > max_x)
    fraction = np.divide(
        signed_distance,
        points.real - prev_points.real,
        where=crosses,
        out=np.zeros(len(points)),
    )
    emit_mask = np.column_stack([crosses, signed_distance <= 0])
    return np.column_stack([points + fraction * (prev_points - points), points])[
        emit_mask
    ], np.repeat(ring_ids, emit_mask.sum(1))


def _encode_drawing_commands(
    points: np.ndarray, ring_ids: np.ndarray, shape_ids: np.ndarray, num_shapes: int
) -> pa.Array:
    deltas = points - np.where(_is_run_start(shape_ids), 0, np.roll(points, 1))
    is_ring_start = _is_run_start(ring_ids)
    # Each point has four slots: a leading command, zigzag-encoded dx and dy, and a trailing command.
    slots = np.empty((len(points), 4), np.int64)
    slots[:, 1], slots[:, 2] = deltas.real, deltas.imag
    slots = (slots << 1) ^ (slots >> 63)
    slots[:, 0] = 1 << 3 | _MOVE_TO
    slots[:, 3] = np.where(
        is_ring_start,
        (np.bincount(ring_ids)[ring_ids] - 1) << 3 | _LINE_TO,
        1 << 3 | _CLOSE_PATH,
    )
    emit_mask = np.ones(slots.shape, bool)
    emit_mask[:, 0], emit_mask[:, 3] = is_ring_start, is_ring_start | np.roll(
        is_ring_start, -1
    )
    return _concat_by_group(
        _encode_varints(slots[emit_mask]),
        np.repeat(shape_ids, emit_mask.sum(1)),
        num_shapes,
    )


def _dictionary_encode_entries(
    entries: pa.Array, chunk_ids: np.ndarray, offsets: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode entries per chunk. Return indices shifted by `offsets`, and each chunk's dictionary bytes."""
    encoded = entries.dictionary_encode()
    indices, unique_keys = pd.factorize(
        chunk_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    dict_chunk_ids, codes = np.divmod(unique_keys, len(encoded.dictionary))
    indices += offsets.to_numpy()[chunk_ids] - np.searchsorted(
        dict_chunk_ids, chunk_ids
    )
    return indices, _concat_by_group(
        encoded.dictionary.take(codes), dict_chunk_ids, len(offsets)
    )


def _is_run_start(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(group_ids, prepend=-1) != 0


def _previous_point_indices(ring_ids: np.ndarray) -> np.ndarray:
    """Return the index of each point's predecessor, wrapping around within its ring."""
    is_ring_start = _is_run_start(ring_ids)
    indices = np.arange(len(ring_ids)) - 1
    indices[is_ring_start] = np.flatnonzero(np.roll(is_ring_start, -1))
    return indices


def _ring_areas(points: np.ndarray, ring_ids: np.ndarray, num_rings: int) -> np.ndarray:
    return (
        np.bincount(
            ring_ids,
            cross(points[_previous_point_indices(ring_ids)], points),
            num_rings,
        )
        / 2
    )


def _group_into_lists(
    items: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    return nest(items, np.bincount(group_ids, minlength=num_groups))


def _concat_by_group(
    parts: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    return pc.binary_join(
        _group_into_lists(parts.cast(pa.binary()), group_ids, num_groups), b""
    )


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(
        *(pc.cast(part, pa.binary()) for part in parts), b""
    )


def _encode_field(field_number: int, payloads: pa.Array) -> pa.Array:
    return _concat_binary(
        bytes([field_number << 3 | 2]),
        _encode_varints(pc.binary_length(payloads).fill_null(0)),
        payloads,
    )


def _number(field_number: int, value: int) -> bytes:
    return b"".join(_encode_varints([field_number << 3, value]).to_pylist())


def _encode_varints(values: np.ndarray | pa.Array | list[int]) -> pa.Array:
    """Encode values below 2^35 as protobuf varints: seven bits per byte, lowest first, plus a continuation bit."""
    shifted = np.asarray(values, np.int64)[:, None] >> np.arange(0, 35, 7)
    emit_mask = shifted > 0
    emit_mask[:, 0] = True
    data = (shifted & 0x7F | (shifted > 0x7F) << 7)[emit_mask].astype(np.uint8)
    offsets = np.append(0, np.cumsum(emit_mask.sum(1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(shifted), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
