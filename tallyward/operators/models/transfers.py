"""Estimate vote transfers between a first round and its runoff from precinct-level counts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tallyward.functions.arrow_arrays import unnest
from tallyward.operators.analysis.runoffs import (
    FIRST_ROUND_KEYS,
    PAIR_KEYS,
    RUNOFF_KEYS,
    match_runoffs,
)
from tallyward.operators.analysis.tallies import (
    get_precinct_vote_rows,
    sum_option_votes,
)
from tallyward.operators.common.relational import (
    computed_once,
    fan_out,
    lookup,
    semi_join,
)
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY, CONTEST_OPTION_KEY, CONTEST_PRECINCT_KEY

# A fit has converged when its squared error is provably within this relative tolerance of the minimum.
_TOLERANCE = 0.01

# Each contest pair's matrix has one row per precinct. Columns: a constant 1, both finalists, first-round options.
_FINALISTS, _OPENERS = slice(1, 3), slice(3, None)
_MOMENTS_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in PAIR_KEYS)}, i int, j int, value double"
)
_MAX_DENSE_ROWS = 256


def estimate_vote_transfers(results: DataFrame, min_precincts: int = 10) -> DataFrame:
    """Estimate the share of each first-round option's voters that went to each finalist, per contest pair.

    To avoid pairing options within each precinct, each task computes the Gram matrix of its rows and Spark
    sums those moments. The fit needs only the moments, so its size depends only on the number of options.
    """
    pairs = materialize(match_runoffs(results))
    moments = (
        _build_matrix_rows(results, pairs)
        .sortWithinPartitions(*PAIR_KEYS)
        .mapInArrow(_compute_moments, _MOMENTS_SCHEMA)
        .groupBy(*PAIR_KEYS, "i", "j")
        .agg(F.sum("value").alias("value"))
        .transform(fan_out, *PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("bigint(max(if(j = 0, value, 0))) as precinct_count"),
            expr("collect_list(struct(i, j, value)) as moments"),
        )
        .filter(col("precinct_count") >= min_precincts)
    )
    fit_udf = arrow_udf(
        _fit_rates_batch, "struct<rates: array<array<double>>, squared_error: double>"
    )
    return (
        computed_once(moments, fit=fit_udf("moments"))
        .join(pairs, PAIR_KEYS)
        .selectExpr("*", "posexplode(first_options.option_name) as (i, from_option)")
        .selectExpr("*", "posexplode(runoff_options.option_name) as (j, to_option)")
        .selectExpr(
            *PAIR_KEYS,
            "from_option",
            "to_option",
            "precinct_count",
            "coalesce(get(fit.rates, i)[j], 0) as transfer_rate",
            "sqrt(fit.squared_error / (2 * precinct_count)) as fit_error",
        )
    )


def _build_matrix_rows(results: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build a sparse row of (column, votes) `cells` for each pair and precinct that voted in both contests."""

    def index_options(side: str, offset: int) -> DataFrame:
        options = pairs.selectExpr(
            "*", f"posexplode({side}_options.option_name) as (place, option_name)"
        )
        contest_key_exprs = [f"{side}_{name} as {name}" for name in CONTEST_KEY]
        return options.selectExpr(
            *PAIR_KEYS, *contest_key_exprs, "option_name", f"{offset} + place as column"
        )

    contests = (
        pairs.select(*FIRST_ROUND_KEYS)
        .union(pairs.select(*RUNOFF_KEYS))
        .toDF(*CONTEST_KEY)
    )
    totals = sum_option_votes(
        semi_join(get_precinct_vote_rows(results), contests), CONTEST_PRECINCT_KEY
    )
    option_indices = index_options("runoff", _FINALISTS.start).union(
        index_options("first", _OPENERS.start)
    )
    return (
        lookup(totals, option_indices, CONTEST_OPTION_KEY, "inner")
        .groupBy(*PAIR_KEYS, "precinct_id")
        .agg(expr("collect_list(struct(column, votes)) as cells"))
        .filter(
            f"array_min(cells.column) < {_OPENERS.start} and {_OPENERS.start} <= array_max(cells.column)"
        )
        .drop("precinct_id")
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero upper-triangular (i <= j) Gram matrix entries for each chunk of one pair's rows."""
    for batch in batches:
        pair_keys = batch.select(PAIR_KEYS)
        pair_starts = (
            np.flatnonzero(np.diff([column.to_numpy() for column in pair_keys]).any(0))
            + 1
        )
        chunk_bounds = sorted(
            {*pair_starts, *range(0, len(batch), _MAX_DENSE_ROWS), len(batch)}
        )
        for start, stop in pairwise(chunk_bounds):
            cells, row = unnest(batch["cells"][start:stop])
            used_columns, column = np.unique(cells.field("column"), return_inverse=True)
            matrix = np.zeros((stop - start, len(used_columns) + 1))
            matrix[:, 0], matrix[row, column + 1] = 1, cells.field("votes")
            gram = np.triu(matrix.T @ matrix)
            columns = np.insert(used_columns, 0, 0)
            i, j = np.nonzero(gram)
            key_arrays = pair_keys.take(np.full(len(i), start)).columns
            yield pa.record_batch(
                [*key_arrays, columns[i], columns[j], gram[i, j]],
                [*PAIR_KEYS, "i", "j", "value"],
            )


def _fit_rates_batch(moment_lists: pa.Array) -> pa.Array:
    fits = []
    for moment_list in moment_lists:
        row, column, value = (
            field.to_numpy() for field in moment_list.values.flatten()
        )
        moments = np.zeros((max(column.max(), _OPENERS.start) + 1,) * 2)
        moments[row, column] = moments[column, row] = value
        rates, squared_error = fit_rates(moments)
        fits.append({"rates": rates.tolist(), "squared_error": squared_error})
    float_type = pa.float64()
    return pa.array(
        fits,
        pa.struct(
            {"rates": pa.list_(pa.list_(float_type)), "squared_error": float_type}
        ),
    )


def fit_rates(moments: np.ndarray, sweeps: int = 1_000_000) -> tuple[np.ndarray, float]:
    """Return the least-squares rates and their squared error, using projected gradient descent with momentum.

    Raises ArithmeticError, failing the job, if the duality gap is not within tolerance after `sweeps` iterations.
    """
    gram = moments[_OPENERS, _OPENERS]
    target = moments[_OPENERS, _FINALISTS]
    sum_of_squares = np.trace(moments[_FINALISTS, _FINALISTS])
    norms = np.sqrt(np.maximum(np.diag(gram), 1))
    step_size = (
        1
        / (norms**2 * max(np.linalg.eigvalsh(gram / np.outer(norms, norms))[-1], 1))[
            :, None
        ]
    )
    rates = lookahead = np.zeros_like(target)
    momentum_steps = 0
    for _ in range(sweeps):
        new_rates = _project_to_feasible(
            lookahead - step_size * (gram @ lookahead - target)
        )
        # Adaptive restart: momentum grows with each descent step and resets after an overshoot.
        momentum_steps = (
            momentum_steps + 1
            if np.vdot((new_rates - lookahead) / step_size, new_rates - rates) >= 0
            else 0
        )
        rates, lookahead = new_rates, new_rates + momentum_steps / (
            momentum_steps + 3
        ) * (new_rates - rates)
        gradient = gram @ rates - target
        squared_error = max(sum_of_squares + np.vdot(rates, gradient - target), 0)
        duality_gap = 2 * (np.vdot(gradient, rates) - gradient.min(1, initial=0).sum())
        if duality_gap <= _TOLERANCE * (squared_error + 1):
            return rates, squared_error
    raise ArithmeticError(f"The transfer rates did not converge in {sweeps} sweeps")


def _project_to_feasible(rates: np.ndarray) -> np.ndarray:
    """Project each pair of rates onto the nearest non-negative pair that sums to at most 1."""
    simplex_rate = np.clip((1 + rates[:, :1] - rates[:, 1:]) / 2, 0, 1)
    clipped = np.maximum(rates, 0)
    return np.where(
        clipped.sum(1, keepdims=True) > 1,
        np.hstack([simplex_rate, 1 - simplex_rate]),
        clipped,
    )
