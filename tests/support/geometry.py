"""Brute-force reference implementations of planar geometry. A shape is a list of polygons of rings of (x, y)."""

import json
import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from tests.support.archives import read


def box(x, y, width=1, height=1):
    """Return a rectangle as a closed, counter-clockwise ring."""
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def wkt(*polygons):
    texts = [
        "("
        + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in p)
        + ")"
        for p in polygons
    ]
    return (
        f"POLYGON {texts[0]}"
        if len(texts) == 1
        else f"MULTIPOLYGON ({', '.join(texts)})"
    )


def feature(properties, *rings):
    geometry = {"type": "Polygon", "coordinates": rings} if rings else None
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def layer(*features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def from_geojson(geometry):
    """Convert a GeoJSON geometry to a shape, or return None if it is malformed or unsupported."""
    try:
        polygons = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }[geometry["type"]]
        shape = [
            [[(x + 0.0, y + 0.0) for x, y in ring] for ring in polygon]
            for polygon in polygons
        ]
    except (KeyError, TypeError, ValueError):
        return None
    return (
        shape
        if shape
        and all(shape)
        and all(len(r) >= 4 and r[0] == r[-1] for r in rings(shape))
        else None
    )


def from_wkt(text):
    """Parse a WKT string into a shape, or return None if it is malformed or unsupported."""
    geometry_type, bracket, body = (text or "").partition("(")
    body = (
        re.sub(r"([^\s(),]+) +([^\s(),]+)", r"[\1,\2]", bracket + body)
        .replace("(", "[")
        .replace(")", "]")
    )
    geometry_type = {"POLYGON": "Polygon", "MULTIPOLYGON": "MultiPolygon"}.get(
        geometry_type.strip().upper()
    )
    try:
        return from_geojson({"type": geometry_type, "coordinates": json.loads(body)})
    except ValueError:
        return None


def rings(shape):
    return [ring for polygon in shape for ring in polygon]


def points(shape):
    return [point for ring in rings(shape) for point in ring]


def edges(shape):
    return [edge for ring in rings(shape) for edge in pairwise(ring)]


def segments(shape):
    return {(min(edge), max(edge)) for edge in edges(shape) if edge[0] != edge[1]}


def bounds(shape):
    xs, ys = zip(*points(shape))
    return min(xs), min(ys), max(xs), max(ys)


def turn(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (b[0] - o[0]) * (a[1] - o[1])


def ring_area(ring):
    return sum(turn(ring[0], a, b) for a, b in pairwise(ring)) / 2


def area(shape):
    return sum(
        abs(ring_area(exterior)) - sum(abs(ring_area(hole)) for hole in holes)
        for exterior, *holes in shape
    )


def centroid(shape):
    weighted_sum = np.zeros(2)
    for polygon in shape:
        for index, ring in enumerate(polygon):
            sign = np.sign(ring_area(ring)) * (-1 if index else 1)
            for a, b in pairwise(ring):
                weighted_sum += (
                    sign * turn(ring[0], a, b) / 2 * np.mean([ring[0], a, b], axis=0)
                )
    return tuple(weighted_sum / area(shape))


def contains(shape, point):
    x, y = point
    crossings = (
        a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
        for a, b in edges(shape)
        if (a[1] > y) != (b[1] > y)
    )
    return sum(crossing > x for crossing in crossings) % 2 == 1


def _find_edge_intersections(first, second):
    """Return the edge indices and x coordinates of approximate intersections between two edge arrays."""
    p = first[:, None, 0]
    r = (first[:, 1] - first[:, 0])[:, None]
    q = second[:, 0]
    s = second[:, 1] - second[:, 0]

    def cross(u, v):
        return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]

    with np.errstate(all="ignore"):
        t = cross(q - p, s) / cross(r, s)
        u = cross(q - p, r) / cross(r, s)
    i, j = np.nonzero((t > 0) & (t < 1) & (u > 0) & (u < 1))
    return i, j, p[i, 0, 0] + t[i, j] * r[i, 0, 0]


def crosses_itself(ring):
    """Check for self-intersection, confirming candidates with exact arithmetic on the decimal coordinates."""
    ring_edges = np.array(list(pairwise(ring)))
    exact_edges = list(pairwise((Fraction(str(x)), Fraction(str(y))) for x, y in ring))
    candidates = (
        (exact_edges[i], exact_edges[j])
        for i, j in zip(*_find_edge_intersections(ring_edges, ring_edges)[:2])
    )
    return any(
        turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
        for (a, b), (c, d) in candidates
    )


def intersection_area(first, second):
    """Compute the intersection area using vertical slabs with no edge crossings, measured at their midpoints."""
    edges_a = np.array(edges(first))
    edges_b = np.array(edges(second))
    all_edges = np.concatenate([edges_a, edges_b])
    shape_ids = np.repeat([0, 1], [len(edges_a), len(edges_b)])
    total = 0.0
    for left, right in pairwise(
        np.unique(
            np.concatenate(
                [all_edges[:, 0, 0], _find_edge_intersections(edges_a, edges_b)[2]]
            )
        )
    ):
        x = (left + right) / 2
        spans_slab = (all_edges[:, 0, 0] > x) != (all_edges[:, 1, 0] > x)
        a = all_edges[spans_slab, 0]
        b = all_edges[spans_slab, 1]
        heights = a[:, 1] + (x - a[:, 0]) / (b[:, 0] - a[:, 0]) * (b[:, 1] - a[:, 1])
        crossed_shape_ids = shape_ids[spans_slab][np.argsort(heights)]
        in_both = (np.cumsum(crossed_shape_ids) % 2) * (
            np.cumsum(1 - crossed_shape_ids) % 2
        )
        total += (right - left) * float(np.diff(np.sort(heights)) @ in_both[:-1])
    return float(total)


def distance_to_segment(p, a, b):
    squared_length = math.dist(a, b) ** 2
    t = (
        min(
            max(
                ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1]))
                / squared_length,
                0,
            ),
            1,
        )
        if squared_length
        else 0
    )
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def components(nodes, links):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in links:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


class BoundaryMap:
    """In-memory index of the precinct boundaries stored in an archive."""

    def __init__(self, archive):
        self.rows = {
            row["precinct_geometry_id"]: row
            for row in read(archive, "precinct_geometries")
        }
        parsed = {key: from_wkt(row["geometry_wkt"]) for key, row in self.rows.items()}
        self.shapes = {key: shape for key, shape in parsed.items() if shape}
        self.areas = {key: area(shape) for key, shape in self.shapes.items()}
        self.bounds = {key: bounds(shape) for key, shape in self.shapes.items()}
        self.vintages = sorted({row["valid_from_year"] for row in self.rows.values()})
        self._by_precinct = defaultdict(list)
        keys_by_segment = defaultdict(list)
        for key, row in self.rows.items():
            self._by_precinct[row["precinct_id"]].append(row)
            for segment in segments(self.shapes.get(key, [])):
                keys_by_segment[row["valid_from_year"], segment].append(key)
        self.neighbours = defaultdict(set)
        for a, b in (
            pair for keys in keys_by_segment.values() for pair in combinations(keys, 2)
        ):
            self.neighbours[a].add(b)
            self.neighbours[b].add(a)

    def of_vintage(self, year):
        return [key for key in self.shapes if self.rows[key]["valid_from_year"] == year]

    def in_force(self, precinct_id, year):
        """Return the precinct's highest boundary ID that is valid in `year`, or None."""
        valid_ids = [
            row["precinct_geometry_id"]
            for row in self._by_precinct[precinct_id]
            if year is not None
            and row["valid_from_year"] <= year <= (row["valid_to_year"] or year)
        ]
        return max(valid_ids, default=None)

    def shape_in_force(self, precinct_id, year):
        """Return the ID of the boundary valid in `year`, or None if it has no parseable geometry."""
        boundary_id = self.in_force(precinct_id, year)
        return boundary_id if boundary_id in self.shapes else None

    def overlaps(self, old_ids, new_ids):
        """Yield (old ID, new ID, intersection area) for positive-area shapes whose bounding boxes overlap."""
        for old_id in old_ids:
            west, south, east, north = self.bounds[old_id]
            for new_id in new_ids:
                left, bottom, right, top = self.bounds[new_id]
                boxes_overlap = (
                    west < right and left < east and south < top and bottom < north
                )
                if boxes_overlap and min(self.areas[old_id], self.areas[new_id]) > 0:
                    yield old_id, new_id, intersection_area(
                        self.shapes[old_id], self.shapes[new_id]
                    )
