"""Near-duplicate embeddings by an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, and so do
their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid of that width on the
leading principal axes. The sorted sequence is self-joined by recursively splitting pairs of intervals, first
as a DataFrame and then within each task. Pairs whose bounding boxes are more than epsilon apart are pruned.

The join is exact, but pruning depends on the data. If the variance is not concentrated in a few axes, as with
random directions, almost nothing is pruned and the cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    sequence,
    size,
    when,
)

from tallyward.llm.batches import build_list_array
from tallyward.llm.links import collapse_exact_duplicates, summarize_links, verify_tiles
from tallyward.llm.tables import fingerprint, deduplicate_by_key
from tallyward.operators.common.numbering import number_rows
from tallyward.operators.common.relational import lookup
from tallyward.runtime import materialize

GRID_AXES = 8
# PCA uses at most this many leading coordinates, which caps the covariance matrix at 8 MB.
_MAX_COORDINATES = 1024
_INTERVAL_PARTS = 16
_LEAF_VECTORS = 512
_MIN_BLOCK_VECTORS = 2**12
# These limits bound the runtime per tile and cap its matrix at 64 MB.
_MAX_BLOCK_VECTORS = 2**16
_MAX_BLOCK_COMPONENTS = 2**22
# Well above any rounding error, so pairs exactly at the threshold are never pruned.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int | None = None
) -> DataFrame:
    """Link all vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    Reads `vec_id` and `embedding`. Returns one row per vector with `vec_id`, `n_links` (number of directly
    linked vectors), `component_id` (minimum id in its connected component) and `kept` (whether it has that
    id). A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Vectors
    of different dimensions are not compared. Each task holds two blocks of `block_size` vectors at a time.
    The block size is picked by `choose_block_size` by default and does not affect the result.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the greatest row.
    """
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    )
    items = deduplicate_by_key(rows, "id").withColumn(
        "fingerprint", when(is_valid, fingerprint("vector"))
    )
    distinct = collapse_exact_duplicates(items)
    count, max_dim = distinct.agg(F.count("*"), F.max(size("vector"))).first()
    num_partitions = int(
        embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_size = block_size or choose_block_size(count, max_dim or 1, num_partitions)

    grid = Grid(
        _compute_principal_axes(distinct, min(max_dim or 1, _MAX_COORDINATES)),
        threshold,
    )
    ranked = _rank_by_grid_order(distinct, grid).withColumn(
        "block", expr(f"rank div {block_size}")
    )
    pairs = find_candidate_block_pairs(ranked, -(-count // block_size), grid)
    symmetric_pairs = pairs.union(pairs.filter("a != b").select("b", "a")).toDF(
        "block", "partner"
    )
    tile_rows = lookup(ranked.drop("point"), symmetric_pairs, ["block"], "inner")
    verified = verify_tiles(tile_rows, grid.join_tile, order="rank")
    return summarize_links(items, distinct, verified).withColumnRenamed("id", "vec_id")


def choose_block_size(num_vectors: int, longest: int, tasks: int) -> int:
    """Return the largest block size that fits in task memory and still gives each task about two tiles.

    A vector is shuffled once per candidate partner block, so larger blocks mean a smaller shuffle.
    """
    target_size = max(ceil(num_vectors / (2 * sqrt(tasks))), _MIN_BLOCK_VECTORS)
    return min(target_size, _MAX_BLOCK_VECTORS, ceil(_MAX_BLOCK_COMPONENTS / longest))


@dataclass(frozen=True)
class Grid:
    """An epsilon grid defined by orthonormal `axes` (one per column) and a cosine similarity `threshold`."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.threshold) + _TOLERANCE

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Normalise the vectors and project them onto the grid axes.

        An extra leading coordinate keeps vectors of different dimensions more than epsilon apart.
        """
        points = np.empty((len(vectors), 1 + self.axes.shape[1]))
        for rows, matrix in _group_by_dimension(vectors):
            points[rows, 0] = 2 * self.epsilon * matrix.shape[1]
            points[rows, 1:] = (
                _l2_normalize(matrix)[:, : len(self.axes)]
                @ self.axes[: matrix.shape[1]]
            )
        return points

    def join_tile(
        self, tile: pa.Table, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching pairs between two intervals of the sorted sequence.

        A float32 prefilter, with a margin of twice its worst-case error, rejects most rows at half the cost.
        """
        vectors = tile["vector"].combine_chunks()
        points = self.points(vectors)
        for rows, matrix in _group_by_dimension(vectors):
            norms = np.linalg.norm(matrix, axis=1)
            unit_f32 = _l2_normalize(matrix).astype(np.float32)
            cutoff = self.threshold - (matrix.shape[1] + 3) * np.finfo(np.float32).eps
            sides = [
                slice(*np.searchsorted(rows, [side.start, side.stop]))
                for side in (left, right)
            ]
            for a, b in self._close_leaves(points[rows], *sides):
                candidates = a.start + np.flatnonzero(
                    (unit_f32[a] @ unit_f32[b].T).max(axis=1) >= cutoff
                )
                if len(candidates):
                    cosines = (
                        matrix[candidates]
                        @ matrix[b].T
                        / np.outer(norms[candidates], norms[b])
                    )
                    left_idx, right_idx = np.nonzero(cosines >= self.threshold)
                    yield rows[candidates][left_idx], rows[b][right_idx]

    def _close_leaves(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        left, right = points[a], points[b]
        if not len(left) or not len(right) or a.start >= b.stop:
            return
        gaps = np.maximum(
            left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
        )
        if np.linalg.norm(gaps.clip(min=0)) > self.epsilon:
            return
        if max(len(left), len(right)) <= _LEAF_VECTORS:
            yield a, b
            return
        for half_a in _bisect_interval(a):
            for half_b in _bisect_interval(b):
                yield from self._close_leaves(points, half_a, half_b)


def find_candidate_block_pairs(
    ranked: DataFrame, num_blocks: int, grid: Grid
) -> DataFrame:
    """Return the block pairs `a` <= `b` whose bounding boxes over `point` are within epsilon.

    Starts with the whole sequence paired with itself. Each level splits the intervals of the remaining pairs
    and prunes the distant pairs, so their blocks are never compared.
    """
    axes = range(1 + grid.axes.shape[1])

    def merge_boxes(boxes: DataFrame, span: int) -> DataFrame:
        return boxes.groupBy(expr(f"block div {span}").alias("block")).agg(
            array(*[F.min(col("least")[axis]) for axis in axes]).alias("least"),
            array(*[F.max(col("most")[axis]) for axis in axes]).alias("most"),
        )

    block_boxes = materialize(
        merge_boxes(ranked.selectExpr("block", "point as least", "point as most"), 1)
    )
    gaps = [
        f"pow(greatest(0, a_least[{i}] - b_most[{i}], b_least[{i}] - a_most[{i}]), 2)"
        for i in axes
    ]
    spans = [1]
    while spans[-1] * _INTERVAL_PARTS < num_blocks:
        spans.append(spans[-1] * _INTERVAL_PARTS)

    pairs = ranked.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as a", "id as b"
    )
    for span in reversed(spans):
        boxes = merge_boxes(block_boxes, span)
        for side in "ab":
            start = col(side) * _INTERVAL_PARTS
            pairs = pairs.withColumn(
                side, explode(sequence(start, start + _INTERVAL_PARTS - 1))
            )
            pairs = pairs.join(boxes.toDF(side, f"{side}_least", f"{side}_most"), side)
        within_epsilon = F.sqrt(expr(" + ".join(gaps))) <= grid.epsilon
        pairs = materialize(
            pairs.filter("a <= b").filter(within_epsilon).select("a", "b")
        )
    return pairs


def _rank_by_grid_order(distinct: DataFrame, grid: Grid) -> DataFrame:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = grid.points(vectors)
        return build_list_array(points.ravel(), np.full(len(points), points.shape[1]))

    projected = distinct.select(
        "id", "copies", "vector", project("vector").alias("point")
    )
    cells = [
        floor(col("point")[axis] / grid.epsilon)
        for axis in range(1 + grid.axes.shape[1])
    ]
    return number_rows(projected, [*cells, "id"], "rank", start=0)


def _compute_principal_axes(distinct: DataFrame, dim: int) -> np.ndarray:
    """Return the leading eigenvectors of the covariance matrix of all unit vectors, as columns."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to every vector so a single matrix holds the count, the sums and the cross products.
        total = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for _, matrix in _group_by_dimension(batch["vector"]):
                augmented = np.column_stack(
                    [np.ones(len(matrix)), _l2_normalize(matrix)[:, :dim]]
                )
                total[: augmented.shape[1], : augmented.shape[1]] += (
                    augmented.T @ augmented
                )
        entries = np.flatnonzero(total)
        yield pa.record_batch({"entry": entries, "value": total.ravel()[entries]})

    partial_sums = distinct.select("vector").mapInArrow(
        sum_moments, "entry long, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_AXES].copy()


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield the row indices and matrix of each group.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its squared norm
    from overflowing or underflowing.
    """
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), dim)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
