"""Profile a delivery of contest files once, then transform it into result rows."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    bit_xor,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    inline_outer,
    isnotnull,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyward.operators.common.numbering import with_exclusive_prefix_sum
from tallyward.operators.common.relational import (
    lookup,
    force_shuffle_join,
    find_rows_to_insert,
    spread,
)
from tallyward.operators.ingest import contest_files
from tallyward.operators.ingest.contest_files import (
    BLOCK_KEY,
    IS_FIRST_BLOCK,
    LOADABLE_STATUSES,
    RECORD_NO_EXPR,
)
from tallyward.operators.ingest.reshape import (
    OVERFLOW,
    WIDE_RECORD,
    conform_results,
    find_block_rejects,
    unpivot_records,
)
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY

_CONTEST_FIELDS = [*CONTEST_KEY, "year", "election_date", "contest_name"]


@dataclass(frozen=True)
class Delivery:
    """Contest file `blocks` and a compact per-block `summary` used to plan and validate a load.

    Each summary row holds the file's status, ids and catalog data, and the block's line_count,
    rows_per_line, byte_count, content_hash and `rejects` (usually empty).
    """

    blocks: DataFrame
    summary: DataFrame

    @classmethod
    def of(cls, files: DataFrame, elections: DataFrame) -> Self:
        blocks = contest_files.split_into_blocks(files)
        block_stats = spread(blocks, *BLOCK_KEY).withColumns(
            {
                "line_count": size("lines"),
                "rows_per_line": size("option_cells"),
                "byte_count": octet_length(array_join("lines", "\n")),
                "content_hash": xxhash64("lines", *contest_files.LAYOUT_COLUMNS),
                "rejects": find_block_rejects(),
            }
        )
        classified = contest_files.with_status(
            block_stats.drop("lines", *contest_files.LAYOUT_COLUMNS), elections
        )
        summary = contest_files.attach_contest_name(classified, elections)
        return cls(
            blocks.select(*BLOCK_KEY, "lines", *contest_files.LAYOUT_COLUMNS), summary
        )

    def inspected(self) -> Self:
        """Return a copy with the summary materialized, for jobs that use it more than once."""
        return replace(self, summary=materialize(self.summary))

    def of_elections(self, condition: Column) -> Self:
        """Filter the delivery by a `condition` on election_id. Excluded files are not parsed again."""
        blocks = (
            contest_files.extract_path_ids(self.blocks)
            .filter(condition)
            .select(*self.blocks.columns)
        )
        return replace(self, blocks=blocks, summary=self.summary.filter(condition))

    def of_contests_in(self, results: DataFrame) -> Self:
        contest_keys = results.select(*CONTEST_KEY).distinct()
        return replace(
            self, summary=lookup(self.summary, contest_keys, CONTEST_KEY, "left_semi")
        )

    def of_contests_absent_from(self, results: DataFrame) -> Self:
        return replace(
            self, summary=find_rows_to_insert(self.summary, results, CONTEST_KEY)
        )

    @property
    def loadable(self) -> DataFrame:
        """The summary rows for contest and turnout files."""
        return self.summary.filter(col("status").isin(LOADABLE_STATUSES))

    @cached_property
    def fingerprint(self) -> int | None:
        """A hash of the paths, headers, records and catalog data of all loadable files."""
        block_hash = xxhash64(
            *BLOCK_KEY, "content_hash", to_json(struct(*_CONTEST_FIELDS))
        )
        return self.loadable.agg(bit_xor(block_hash)).first()[0]

    def file_outcomes(self) -> DataFrame:
        return contest_files.file_outcomes(self.summary.filter(IS_FIRST_BLOCK))

    def quarantine(self) -> DataFrame:
        """Return file_path, record_no, option_name and reason for each rejected file, record and row."""
        is_loadable = col("status").isin(LOADABLE_STATUSES)
        is_wide = col("is_wide")
        reason = (
            when(~is_loadable, col("status"))
            .when(is_wide, WIDE_RECORD)
            .otherwise(OVERFLOW)
        )
        return (
            self.summary.select("*", inline_outer(when(is_loadable, col("rejects"))))
            .filter(
                when(is_loadable, isnotnull("line_index")).otherwise(
                    expr(IS_FIRST_BLOCK)
                )
            )
            .select(
                "file_path",
                expr(RECORD_NO_EXPR).alias("record_no"),
                explode_outer(when(~is_wide, array_compact("lost"))).alias(
                    "option_name"
                ),
                reason.alias("reason"),
            )
        )

    def row_count(self) -> int:
        """Compute the expected row count from the summary, without generating the rows."""
        block_row_count = expr(
            "bigint(line_count) * rows_per_line - size(array_compact(flatten(rejects.lost)))"
        )
        return self.loadable.agg(F.sum(block_row_count)).first()[0] or 0

    def rows(self) -> DataFrame:
        """Return the loadable rows with file metadata and record_no, but without result_id."""
        return self._rows_of(self.loadable.drop("rejects"))

    def numbered_rows(self, first_id: int = 1) -> DataFrame:
        """Return the loadable rows with contiguous ids in election, contest, file, option and record order.

        The unpivoted rows are never sorted or shuffled. Each option in a block gets an id range whose
        start is derived from the summary, so each task can assign its ids independently.
        """
        id_range = get("runs", col("option_no"))
        line_index = col("line_index")
        skipped_before = (
            array_position(
                sort_array(array_append(id_range.skipped, line_index)), line_index
            )
            - 1
        )
        result_id = (
            id_range.first_id
            + line_index
            - when(size(id_range.skipped) == 0, 0).otherwise(skipped_before)
        )
        return conform_results(
            self._rows_of(self._id_runs(first_id)).withColumn("result_id", result_id)
        )

    def _rows_of(self, block_metadata: DataFrame) -> DataFrame:
        # Shuffle the blocks once, while they are still compact text, before any exploding or unpivoting.
        records = contest_files.split_records(
            force_shuffle_join(self.blocks).join(block_metadata, BLOCK_KEY)
        )
        return unpivot_records(records)

    def _id_runs(self, first_id: int) -> DataFrame:
        """Return one row per block with `runs`, holding each option's first id and skipped line indices."""
        skipped_lines_sql = """
            transform(sequence(0, rows_per_line - 1),
                      option -> filter(rejects, reject -> reject.lost[option] is not null).line_index)"""
        id_ranges = (
            self.loadable.selectExpr(
                "*", f"posexplode({skipped_lines_sql}) as (option_no, skipped)"
            )
            .withColumn("ids", expr("line_count - size(skipped)"))
            .select(*_CONTEST_FIELDS, *BLOCK_KEY, "option_no", "skipped", "ids")
        )
        id_order = [*CONTEST_KEY, "file_path", "option_no", "records_before"]
        sorted_ranges = sort_array(
            collect_list(struct("option_no", "first_id", "skipped"))
        )
        return (
            with_exclusive_prefix_sum(id_ranges, id_order, "ids", "first_id", first_id)
            .repartition(*BLOCK_KEY)
            .groupBy(*BLOCK_KEY, *_CONTEST_FIELDS)
            .agg(sorted_ranges.alias("runs"))
        )
