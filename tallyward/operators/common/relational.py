"""Joins and projections that tolerate heavily skewed keys."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    equal_null,
    inline_outer,
    struct,
)

from tallyward.session import get_bytes_per_task

# About 50 MB as a hash table.
MOST_BROADCAST_KEYS = 500_000
MOST_BROADCAST_BYTES = 50_000_000

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `dimension` to potentially skewed `facts` using null-safe equality on `keys`.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits
    skewed fact partitions. Splitting requires a dedicated shuffle on both sides, which Spark would skip for
    a dimension just aggregated on the same keys. The null-safe comparison forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    condition = reduce(
        and_, key_conditions if where is None else [*key_conditions, where]
    )
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `rows` that grow with the input, regardless of Spark's size estimate.

    Spark estimates exploded rows from the size of their compressed source text and could broadcast millions.
    """
    return rows.hint("merge")


def broadcast_if(is_small: bool, rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `rows` is known to be small, and a shuffle join otherwise.

    AQE would make the same choice, but only after shuffling the other side as well.
    """
    return broadcast(rows) if is_small else force_shuffle_join(rows)


def semi_join(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return the `rows` with a match in `included_keys`, which holds a few narrow key columns and is read twice.

    If the distinct key count is small enough, the keys are broadcast to avoid shuffling `rows`.
    """
    keys = included_keys.distinct()
    key_count = keys.count()
    if key_count == 0:
        return rows.limit(0)
    return lookup(
        rows,
        broadcast_if(key_count <= MOST_BROADCAST_KEYS, keys),
        keys.columns,
        "left_semi",
    )


def anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the `rows` with no match in `excluded_keys`. Unlike `semi_join`, this expects distinct keys."""
    keys = broadcast_if(excluded_keys.count() <= MOST_BROADCAST_KEYS, excluded_keys)
    return lookup(rows, keys, keys.columns, "left_anti")


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a hot group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first_per_group(
    rows: DataFrame, group_cols: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order`. Unlike `dropDuplicates`, this controls which row is kept."""
    return top_n_per_group(rows, group_cols, order, 1, "_rank").drop("_rank")


def find_rows_to_insert(
    new: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `new` whose key is not in `stored`, for an insert-if-absent write."""
    return lookup(new, stored.select(*keys).distinct(), keys, "left_anti")


def computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once, however often they are used downstream.

    Catalyst inlines a regular column's expression into subsequent filters and array lambdas, which would
    reparse text on every use. It does not inline through a generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline_outer(array(values)))


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small but expensive-to-parse scan across all cores.

    A scan is shuffled only if it has fewer files than cores and less than a full partition's bytes per core,
    so parallelism is never reduced. The task count is not a reliable signal: Spark plans several tasks for
    a Parquet file even if it has a single row group, which only one task reads.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    scan = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if (
        scan.nodeName() != "LogicalRelation"
        or int(scan.stats().sizeInBytes()) >= num_cores * max_partition_bytes
    ):
        return rows
    # Count files in the JVM, because `DataFrame.inputFiles` would transfer every path to Python.
    return (
        rows
        if len(rows._jdf.inputFiles()) >= num_cores
        else rows.repartition(num_cores, *key)
    )


def choose_aggregation_partitions(results: DataFrame) -> int:
    """Return the partition count to use before a high-cardinality aggregation, or 1 if `results` fits in one task.

    A row group is read by a single task regardless of size. Partial aggregation there would hold all of it in
    a hash table and barely reduce the data. The count is based on the size of the source files of `results`.
    """
    spark = results.sparkSession
    leaves = results._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(scan.stats().sizeInBytes()) for scan in scans]
    num_tasks = ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / get_bytes_per_task(spark)
    )
    # Double the count, because after a shuffle each task holds both the partial and the final aggregates.
    return (
        max(2 * num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def fan_out(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data into `spark.sql.shuffle.partitions` partitions.

    Without an explicit count, AQE would coalesce these partitions into a few slow tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
