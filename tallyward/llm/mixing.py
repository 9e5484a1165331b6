"""Mix sources to target sizes using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that are at most `max_copies` and meet every source's target, the
solution closest in relative entropy to sampling each document once is

    rate = min(max_copies, exp(tilt * size))

with one `tilt` per source. The tilts minimise the convex dual. Its gradient is each source's expected size
minus its target and its Hessian is diagonal, so a Newton iteration is a single aggregation over document
counts by source and size. Per-source state stays in DataFrames, so the number of sources is not limited.
"""

from collections.abc import Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    least,
    lit,
    nvl,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyward.llm.tables import select_deduplicated_texts
from tallyward.operators.common.numbering import number_rows
from tallyward.operators.common.relational import (
    MOST_BROADCAST_BYTES,
    broadcast_if,
    fan_out,
    lookup,
)
from tallyward.runtime import materialize, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
_BYTES_PER_SOURCE = 128
_DUAL_COLUMNS = [
    "source",
    "source_size",
    "n_documents",
    "target",
    "tilt",
    "low",
    "high",
]


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words. Null is treated as its own source.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest row.
    """
    texts = select_deduplicated_texts(documents, col("source").cast("string"))
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    return stored(texts.select("doc_id", "source", word_count.alias("size")), "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, repeating `cycle` over the sources in code point order, nulls last."""
    ranked = number_rows(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "rank", start=0
    )
    weight = lit([float(value) for value in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    documents_per_task: int = 5_000,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `sizes` has a unique `doc_id`, `source` and `size` in any unit. `weights` has a `weight` per `source`;
    missing weights default to 0. A total of `budget` times the corpus size is allocated by weight. Targets
    are capped at `max_copies` times the source size, and the excess is redistributed by weight until all
    sources are capped.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `rate`, `copies` (the rate rounded down or
    up) and `taken` (copies times size). A document with a zero or null size uses no budget and gets one copy.
    Ties are broken by id for determinism. Rounding is balanced within groups of about `documents_per_task`.
    """
    sizes = sizes.select(
        "doc_id", "source", coalesce(col("size").cast("long"), lit(0)).alias("size")
    )
    size_counts = stored(
        sizes.groupBy("source", "size").agg(count("*").alias("n")), "size-counts"
    )
    totals = size_counts.groupBy("source").agg(
        F.sum(col("n") * col("size")).alias("source_size"),
        F.sum("n").alias("n_documents"),
    )
    with_weights = lookup(
        totals,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = stored(
        with_weights.withColumn("weight", expr("double(greatest(weight, 0))")),
        "sources",
    )
    table_bytes = sources.agg(
        F.sum(nvl(octet_length("source"), lit(0)) + _BYTES_PER_SOURCE)
    ).first()[0]
    n_partitions = (table_bytes or 0) // MOST_BROADCAST_BYTES + 1

    targets = _allocate_budget(sources.coalesce(n_partitions), budget, max_copies)
    tilts = _solve_dual(size_counts, targets, max_copies, n_partitions)
    rates = lookup(
        sizes, broadcast_if(n_partitions == 1, tilts), ["source"], "inner"
    ).select(
        *sizes.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
        pmod(xxhash64("doc_id"), ceil(col("n_documents") / documents_per_task)).alias(
            "salt"
        ),
        (pmod(xxhash64(lit(1), "doc_id"), lit(2**32)) / 2**32).alias("draw"),
    )
    schema = (
        rates.drop("salt", "draw")
        .withColumn("copies", col("size"))
        .schema.simpleString()
    )
    rounded = (
        fan_out(rates, "source", "salt")
        .groupBy("source", "salt")
        .applyInArrow(_round_rates, schema)
    )
    return rounded.withColumn("taken", col("copies") * col("size"))


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of `documents` by the number of `copies` that `mix` assigns to its `doc_id`."""
    rows = documents.select("doc_id", struct("*").alias("row"))
    sampled = rows.join(
        mix.select("doc_id", "copies").filter("copies > 0").hint("shuffle_hash"),
        "doc_id",
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: the size per unit of weight rises as sources reach their cap."""
    max_target = col("source_size") * float(max_copies)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * size_per_weight >= max_target
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(
                col("source_size") * float(budget)
                - when(is_capped, max_target).otherwise(0)
            ),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, max_target)
            )
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent < log(max_copies), exp(exponent)).otherwise(float(max_copies))


def _deterministic_sum(terms: Column) -> Column:
    """Sum as decimals so that rounding does not depend on task completion order."""
    return F.sum(terms.cast("decimal(38, 12)")).cast("double")


def _solve_dual(
    size_counts: DataFrame, targets: DataFrame, max_copies: int, n_partitions: int
) -> DataFrame:
    """Add each source's `tilt` by Newton's method, bisecting when a step leaves the `low`/`high` bracket."""
    tilt, low, high, gradient = (
        col(name) for name in ("tilt", "low", "high", "gradient")
    )
    # Sizes are integers, so the lower bound samples at most the target and the upper bound reaches the cap.
    min_tilt = least(
        nvl(F.log(try_divide("target", "source_size")), lit(-1000.0)), lit(0.0)
    )
    dual = targets.withColumns({"low": min_tilt, "high": lit(log(max_copies))})
    is_capped = col("target") >= col("source_size") * max_copies
    dual = dual.withColumn(
        "tilt", when(is_capped, high).when(col("target") == 0, low).otherwise(0.0)
    )

    expected_size = col("n") * col("size") * _sampling_rate(max_copies)
    curvature = when(
        _sampling_rate(max_copies) < max_copies, expected_size * col("size")
    )
    residual = _deterministic_sum(expected_size) - col("target")
    derivatives = [
        residual.alias("gradient"),
        _deterministic_sum(curvature).alias("hessian"),
    ]
    is_converged = F.abs(gradient) <= _TOLERANCE * (col("target") + 1)
    newton_tilt = tilt - try_divide(gradient, "hessian")
    for _ in range(_MAX_ITERATIONS):
        with_tilts = lookup(
            size_counts,
            broadcast_if(n_partitions == 1, dual.select(_DUAL_COLUMNS)),
            ["source"],
            "inner",
        )
        dual = materialize(
            with_tilts.groupBy(_DUAL_COLUMNS).agg(*derivatives).coalesce(n_partitions)
        )
        if dual.filter(~is_converged).isEmpty():
            return dual
        bracket = {
            "low": when(gradient < 0, tilt).otherwise(low),
            "high": when(gradient > 0, tilt).otherwise(high),
        }
        next_tilt = when(
            (newton_tilt > low) & (newton_tilt < high), newton_tilt
        ).otherwise((low + high) / 2)
        dual = dual.withColumns(bracket).withColumn(
            "tilt", when(is_converged, tilt).otherwise(next_tilt)
        )
    raise ArithmeticError(
        f"The mix did not converge in {_MAX_ITERATIONS} Newton iterations"
    )


def _round_rates(rows: pa.Table) -> pa.Table:
    """Round rates to integer `copies` in descending size order, carrying the rounding error forward.

    The pseudorandom `draw` sets the direction, unless one direction would leave an error that the remaining
    documents cannot offset.
    """
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes, rates, draws = (rows[name].to_numpy() for name in ("size", "rate", "draw"))
    copies = np.floor(rates).astype(np.int64)
    remainders = sizes * (rates - copies)
    fractional_rows = np.flatnonzero(remainders)
    remaining_target = float(remainders.sum())
    remaining_size = int(sizes[fractional_rows].sum())
    error = 0.0
    columns = (
        values[fractional_rows].tolist() for values in (sizes, remainders, draws)
    )
    for row, size, remainder, draw in zip(
        fractional_rows.tolist(), *columns, strict=True
    ):
        remaining_size -= size
        error += remainder
        excess = max(size - remaining_target, 0)
        shortfall = max(remaining_target - remaining_size, 0)
        if excess < shortfall or (excess == shortfall and error > draw * size):
            copies[row] += 1
            remaining_target -= size
            error -= size
    return rows.drop_columns(["salt", "draw"]).append_column("copies", pa.array(copies))
