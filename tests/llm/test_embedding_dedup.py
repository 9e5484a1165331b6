"""Test that the grid join finds exactly the same pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa

from tallyward.llm.embedding_dedup import (
    Grid,
    choose_block_size,
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from tests.llm.support import index_by_id, summarize_components, table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicates(vectors):
    def is_valid(vector):
        return (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    valid_vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in vectors.items()
        if is_valid(vector)
    }
    norms = {vec_id: math.hypot(*vector) for vec_id, vector in valid_vectors.items()}

    def is_linked(a, b):
        comparable = (
            a in valid_vectors
            and b in valid_vectors
            and len(valid_vectors[a]) == len(valid_vectors[b])
        )
        return (
            comparable
            and valid_vectors[a] / norms[a] @ valid_vectors[b] / norms[b] >= 0.9
        )

    return summarize_components(vectors, is_linked)


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(250, 12)) * np.geomspace(3, 0.5, 12)
    cluster = scattered[0] + rng.normal(size=(60, 12)) * 0.3
    chain = [[math.cos(step * 0.4), math.sin(step * 0.4)] for step in range(9)]
    near_threshold = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [8.999999, -3.0, -3.0, -1.0],
    ]
    extreme = [[1e-200, 1e-200, 0.0], [1e200, 1e200, 0.0]]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    duplicates = [scattered[1].tolist()] * 150
    embeddings = [
        *scattered.tolist(),
        *cluster.tolist(),
        *chain,
        *near_threshold,
        *extreme,
        *invalid,
        *duplicates,
    ]
    vectors = dict(
        zip((rng.permutation(len(embeddings)) - 100).tolist(), embeddings, strict=True)
    )

    (first_id, vector), *_ = vectors.items()
    rows = [*vectors.items(), (first_id, vector), (first_id, None), (None, vector)]
    result_df = find_near_duplicate_vectors(table(spark, rows, SCHEMA), block_size=16)
    assert index_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == brute_force_duplicates(vectors)


def test_distinguishes_pairs_within_float32_epsilon_of_threshold():
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(400, 400))).Q
    cosines = 0.9 + np.tile([1e-11, -1e-11], 100)[:, None]
    matrix = np.vstack(
        [basis[:200], cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]]
    )
    tile = pa.table({"vector": matrix.tolist()})
    link_batches = Grid(np.eye(400, 2), 0.9).join_tile(
        tile, slice(0, 200), slice(200, 400)
    )
    links = [
        pair for left, right in link_batches for pair in zip(left, right, strict=True)
    ]
    assert links == [(row, 200 + row) for row in range(0, 200, 2)]


def test_block_size_scales_with_input_up_to_task_limit():
    sizes = [
        choose_block_size(count, longest=64, tasks=100)
        for count in (0, 200_000, 10**10)
    ]
    assert sizes == [4096, 10_000, 65_536]
    assert choose_block_size(10**10, longest=8192, tasks=100) == 512


def test_prunes_distant_block_pairs(spark):
    points_df = spark.range(40).selectExpr(
        "id as block", "array(0d, id * 0.3d) as point"
    )
    pairs = find_candidate_block_pairs(points_df, 40, Grid(np.eye(1), 0.9)).collect()
    assert sorted(pairs) == [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]


def test_splitting_large_tile_preserves_all_links():
    angles = np.linspace(0, np.pi, 2100)
    matrix = np.column_stack([np.cos(angles), np.sin(angles)])
    all_rows = slice(0, len(matrix))
    link_batches = Grid(np.eye(2), 0.9).join_tile(
        pa.table({"vector": matrix.tolist()}), all_rows, all_rows
    )
    assert (
        sum((left < right).sum() for left, right in link_batches)
        == np.triu(matrix @ matrix.T >= 0.9, 1).sum()
    )
