"""Correlations of precinct vote shares between options in different contests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, sort_array

from tallyward.operators.analysis.tallies import get_precinct_vote_rows
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.relational import computed_once
from tallyward.operators.models.profiles import (
    MIN_PRECINCTS,
    EPSILON,
    Shard,
    map_shards,
    split_option,
    build_split_shards,
    build_single_shards,
)

# Count, sums, sums of squares and sum of products for options a and b, over precincts that have both.
_MOMENTS = ("n", "a", "b", "aa", "bb", "ab")
_MAX_DENSE_CELLS = 1 << 18


def compute_correlations(
    results: DataFrame, min_precincts: int = MIN_PRECINCTS
) -> DataFrame:
    """Compute the Pearson correlation of precinct shares between options in different contests of an election.

    To avoid a per-precinct self-join, each shard's matrix is multiplied by its transpose and Spark sums the products.
    """
    schema = (
        f"one string, other string, {', '.join(f'{name} double' for name in _MOMENTS)}"
    )

    def compute_shard_moments(row: pa.StructScalar) -> Iterator[dict]:
        shard = Shard(row)
        mask = shard.option_precincts[shard.columns] >= min_precincts
        for a, b, moments in _compute_pair_moments(
            shard.rows[mask], shard.columns[mask], shard.values[mask]
        ):
            yield {
                "one": shard.options.take(a),
                "other": shard.options.take(b),
                **moments,
            }

    def process_regular(rows: DataFrame) -> DataFrame:
        return map_shards(build_single_shards(rows), compute_shard_moments, schema)

    def process_skewed(rows: DataFrame) -> DataFrame:
        partial_moments = map_shards(
            build_split_shards(rows), compute_shard_moments, schema
        )
        sums = [F.sum(name).alias(name) for name in _MOMENTS]
        return partial_moments.groupBy("election_id", "one", "other").agg(*sums)

    left_option, right_option = (split_option(name) for name in ("one", "other"))
    return (
        transform_with_skew_handling(
            get_precinct_vote_rows(results),
            ["election_id"],
            process_regular,
            process_skewed,
        )
        .selectExpr("*", "aa - a * a / n as spread_a", "bb - b * b / n as spread_b")
        .filter(
            f"n >= {min_precincts} and spread_a > {EPSILON} * aa and spread_b > {EPSILON} * bb"
        )
        .transform(computed_once, pair=sort_array(array(left_option, right_option)))
        .filter("pair[0].contest_id < pair[1].contest_id")
        .selectExpr(
            "election_id",
            "pair[0].contest_id as contest_a",
            "pair[0].option_name as option_a",
            "pair[1].contest_id as contest_b",
            "pair[1].option_name as option_b",
            "bigint(n) as precinct_count",
            "greatest(-1, least(1, (ab - a * b / n) / sqrt(spread_a * spread_b))) as correlation",
        )
    )


def _compute_pair_moments(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
    """Yield co-occurring column pairs and their moments, recursively halving large sparse blocks first."""
    _, row_idx = np.unique(rows, return_inverse=True)
    unique_cols, col_idx = np.unique(columns, return_inverse=True)
    num_rows = row_idx.max(initial=0) + 1
    if num_rows > 1 and len(unique_cols) * max(num_rows, len(unique_cols)) > max(
        _MAX_DENSE_CELLS, 4 * len(values)
    ):
        for mask in (row_idx < num_rows // 2, row_idx >= num_rows // 2):
            yield from _compute_pair_moments(rows[mask], columns[mask], values[mask])
        return
    present, shares = np.zeros((2, num_rows, len(unique_cols)))
    present[row_idx, col_idx], shares[row_idx, col_idx] = 1, values
    counts = present.T @ present
    sums = shares.T @ present
    squares = shares.T**2 @ present
    products = shares.T @ shares
    a, b = np.nonzero(np.triu(counts, 1))
    moments = (
        counts[a, b],
        sums[a, b],
        sums[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    )
    yield unique_cols[a], unique_cols[b], dict(zip(_MOMENTS, moments))
