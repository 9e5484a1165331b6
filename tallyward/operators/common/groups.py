"""Operations that need a whole group in one task, with skew handling for oversized groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyward.operators.common.relational import fan_out
from tallyward.runtime import materialize

HOT_ROWS_SETTING = "spark.tallyward.hotGroupRows"
DEFAULT_HOT_ROWS = 200_000

# Maximum number of hot keys to match with an `isin` filter before falling back to a join.
_MOST_LISTED = 1000

Transform = Callable[[DataFrame], DataFrame]


def hot_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot, configurable per session."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def transform_with_skew_handling(
    rows: DataFrame,
    group_cols: Sequence[str],
    regular: Transform,
    hot: Transform,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Apply `regular` to groups that fit in one task and `hot` to the rest, then union the results.

    Both transforms must be equivalent. `regular` may move a whole group into one task with a single shuffle,
    while `hot` must handle groups of any size. Group sizes are computed eagerly.

    If `rows` is an expensive aggregation, pass its input as `counted_in` to measure group sizes there instead.
    """
    # Hash collisions only inflate the counts, so at worst a regular group is treated as hot.
    key = xxhash64(*group_cols)
    group_sizes = (
        (rows if counted_in is None else counted_in).groupBy(key.alias("key")).count()
    )
    oversized = group_sizes.filter(col("count") > hot_rows(rows.sparkSession))
    hot_keys = [row.key for row in oversized.orderBy("key").take(_MOST_LISTED + 1)]
    if not hot_keys:
        return regular(rows)
    if len(hot_keys) <= _MOST_LISTED:
        is_hot = key.isin(hot_keys)
        return regular(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))
    hot_keys_df = materialize(oversized.selectExpr("key as _hot_key"))
    regular_df, hot_df = (
        rows.join(hot_keys_df, key == col("_hot_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return regular(regular_df).unionByName(hot(hot_df))


def drop_copies(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on one non-null column, for streams where a single key may have very many duplicates.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds the key's state, so each Arrow
    batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def map_whole_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to Arrow tables containing one or more complete groups. The caller must bound group sizes.

    `applyInArrow` makes one call per group, and that overhead dominates when there are many small groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _split_at_group_boundaries(batches):
            yield from func(table.drop_columns("_group")).to_batches()

    partitioned = fan_out(rows.withColumn("_group", xxhash64(*group_cols)), "_group")
    return partitioned.sortWithinPartitions("_group").mapInArrow(
        process_partition, schema
    )


def _split_at_group_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        group_hashes = batch["_group"].to_numpy()
        last_group_start = np.searchsorted(group_hashes, group_hashes[-1])
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
