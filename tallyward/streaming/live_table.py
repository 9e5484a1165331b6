"""Streaming sink tables that apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit
from pyspark.sql.types import StructType

from tallyward.operators.common.relational import keep_first_per_group, lookup
from tallyward.sources.tables import Table

COMPACTION_THRESHOLD = 16

MergeFunction = Callable[[DataFrame], DataFrame]


def appended(changes: DataFrame) -> DataFrame:
    """Keep every row from every batch (append-only merge)."""
    return changes


def upsert_by(key_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda changes: keep_first_per_group(changes, key_cols, [desc("batch_id")])


def sum_by(key_cols: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the value columns across batches for each key."""

    def merge(changes: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in changes.columns
            if name not in (*key_cols, "batch_id")
        ]
        return changes.groupBy(*key_cols).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )

    return merge


@dataclass(frozen=True)
class StagedBatch:
    """A micro-batch that has been written but not yet committed."""

    batch_id: int
    folders: list[str]
    rows: DataFrame


class LiveTable:
    """A merge-on-read table with periodic compaction. Each batch writes only its own changes.

    The batch ID is committed atomically with the rows, so a committed batch is skipped when replayed.
    Compaction is tiered: it merges `compact_after` batches, then that many compacted outputs, and so on.
    This keeps write amplification low, however long the stream runs.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        merge: MergeFunction = appended,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self._table = table
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._merge = merge
        self._compact_after = compact_after

    def holds(self, batch_id: int) -> bool:
        return self._table.progress.get("batch_id", -1) >= batch_id

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally semi-joined with `only`, which must not contain nulls.

        The min/max range of each column in `only` is pushed down to skip files using Parquet footer statistics.
        """
        changes = self._table.scan(self._table.version.folders, self._schema)
        if only is not None:
            bounds = only.agg(
                *[array(F.min(name), F.max(name)) for name in only.columns]
            ).first()
            for name, (min_value, max_value) in zip(only.columns, bounds, strict=True):
                changes = changes.filter(col(name).between(min_value, max_value))
            changes = lookup(changes, only.distinct(), only.columns, "left_semi")
        return self._merge(changes).drop("batch_id")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch's changes into the table, unless the batch is already committed."""
        if not self.holds(batch_id):
            self.commit(
                self.stage(
                    self._merge(changes.withColumn("batch_id", lit(batch_id))), batch_id
                )
            )

    def stage(self, changes: DataFrame, batch_id: int) -> StagedBatch:
        batch_df = changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
        folders = self._table.stage(batch_df.select(*self._schema.names))
        return StagedBatch(
            batch_id, folders, self._table.scan(folders, self._schema).drop("batch_id")
        )

    def commit(self, batch: StagedBatch) -> None:
        folders = self._table.version.folders + batch.folders
        commit_count = self._table.version.number + 1
        while commit_count % self._compact_after == 0:
            retained = folders[: -self._compact_after]
            to_compact = folders[-self._compact_after :]
            folders = retained + self._table.stage(
                self._merge(self._table.scan(to_compact, self._schema))
            )
            commit_count //= self._compact_after
        self._table.commit(folders, self._schema, batch_id=batch.batch_id)
