"""Consecutive row numbers, ranks, medians and lags for tables and groups too large for a single task.

A window function sorts each window partition in one task. These functions range-partition instead, which
splits even a very large group evenly, and add the sizes of the preceding partitions to each row's local
index. Only one value per partition is collected to the driver. Inputs are evaluated eagerly.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallyward.operators.common.groups import transform_with_skew_handling, hot_rows
from tallyward.operators.common.relational import lookup
from tallyward.runtime import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, ordered by `order_by` and beginning at `start`."""
    sorted_df = _sort_into_partitions(rows, order_by)
    row_number = _partition_offsets(sorted_df, count("*"), start) + col("_place")
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_place")


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Order, weight: str, output_col: str, start: int = 0
) -> DataFrame:
    """Add `output_col` as `start` plus the sum of `weight` over all preceding rows, ordered by `order_by`."""
    sorted_df = _sort_into_partitions(rows, order_by)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        _partition_offsets(sorted_df, F.sum(weight), start)
        + F.sum(weight).over(window)
        - col(weight)
    )
    return sorted_df.withColumn(output_col, prefix_sum).drop("_slice", "_place")


def rank_within_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str, size_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `rank_col`, and the group's row count as `size_col`."""
    numbered = number_rows(rows, [*keys, *order_by], rank_col)
    group_stats = numbered.groupBy(*keys).agg(
        (F.min(rank_col) - 1).alias("_before"), count("*").alias(size_col)
    )
    ranked = lookup(numbered, group_stats, keys, "inner")
    return ranked.withColumn(rank_col, col(rank_col) - col("_before")).drop("_before")


def with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median of `value_col` as `output_col`, and its row count as `group_size`.

    `tiebreaker` must be unique within a group so that runs of equal values can be split across partitions.
    """
    numbered = number_rows(
        rows.drop("group_size"), [*keys, value_col, tiebreaker], "_number"
    )
    bounds_sum = F.min("_number") + F.max("_number")
    midpoints = numbered.groupBy(*keys).agg(
        array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1)).alias(
            "middles"
        ),
        count("*").alias("group_size"),
    )
    positions = midpoints.select(explode("middles").alias("_number"), "group_size")
    medians = (
        numbered.join(positions, "_number")
        .groupBy(*keys, "group_size")
        .agg(avg(value_col).alias(output_col))
    )
    return lookup(numbered.drop("_number"), medians, keys, "inner")


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int = 1,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the columns from `build_columns` over each group's ordered window, looking back at most `reach` rows.

    Hot groups are split into chunks, each overlapping the previous one by `reach` rows. To avoid computing
    `rows` twice, pass `sized_by`: a DataFrame with a subset of `keys` and at least as many rows per group.
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def apply_chunked_window(rows: DataFrame) -> DataFrame:
        chunk_size = hot_rows(rows.sparkSession)
        own_chunk = f"_number div {chunk_size}"
        last_chunk = f"(_number + {reach}) div {chunk_size}"
        return (
            number_rows(rows, [*keys, *order_by], "_number")
            .selectExpr(
                "*", f"explode(sequence({own_chunk}, {last_chunk})) as _stretch"
            )
            .withColumns(
                build_columns(Window.partitionBy(*keys, "_stretch").orderBy("_number"))
            )
            .filter(f"_stretch = {own_chunk}")
            .drop("_number", "_stretch")
        )

    keys_df = rows.select(*keys) if sized_by is None else sized_by
    return transform_with_skew_handling(
        rows, keys_df.columns, apply_window, apply_chunked_window, counted_in=keys_df
    )


def _sort_into_partitions(rows: DataFrame, order_by: Order) -> DataFrame:
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    # Range bounds are sampled, so materialize the partitions to shared storage before measuring them.
    return materialize(
        rows.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": row_index}
        )
    )


def _partition_offsets(sorted_df: DataFrame, size_expr: Column, start: int) -> Column:
    sizes = dict(sorted_df.groupBy("_slice").agg(size_expr).collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
