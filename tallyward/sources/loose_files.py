"""Distributed listing and reading of text file trees, scaling to any file count or size.

Spark's built-in file sources hold every file name on the driver and skip empty files, which audits must
account for.

Line-oriented files are split into *parts* of a few megabytes, each a row with the source file's path.
`lines_before` counts the non-empty lines in earlier parts, and `opening_lines` holds the file's first two.
Both are null for unsplit files. A `<name>.csv/` directory of `part-<number>.csv` files is read as one file.
"""

import io
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    row_number,
    size,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.functions.csv_text import text_lines
from tallyward.operators.common.relational import computed_once, fan_out
from tallyward.runtime import materialize
from tallyward.sources.folders import Folder

PART_BYTES = 4 * 2**20

# Effectively disables maxFileAge, so streams never skip a file for being much older than the newest one.
ANY_FILE_AGE = "36500d"

_TASK_BYTES = 32 * 2**20
_OPENING_COST_BYTES = 2**15
_ENTRIES = "stored_path string, modified_at timestamp, size bigint"
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def scan_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under `root`, returning one row per part."""
    return read_file_parts(list_files(spark, root))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all non-hidden files with root_uri, stored_path (relative to root_uri), modified_at and size.

    The tree is traversed breadth-first, and the directories at each level are listed in parallel.
    """
    uri = Folder(spark, root).uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ENTRIES))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            entries = [
                {
                    "stored_path": prefix + entry.base_name,
                    "modified_at": entry.mtime,
                    "size": entry.size,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{prefix}")
                )
                if not entry.base_name.startswith(("_", "."))
            ]
            yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    dirs_df = spark.sql("select '' as prefix")
    level_dfs = []
    while not dirs_df.isEmpty():
        entries_df = fan_out(dirs_df, "prefix").mapInArrow(list_directories, _ENTRIES)
        level_dfs.append(materialize(entries_df))
        dirs_df = (
            level_dfs[-1]
            .where("size is null")
            .selectExpr("stored_path || '/' as prefix")
        )
    return (
        reduce(DataFrame.union, level_dfs)
        .where("size is not null")
        .withColumn("root_uri", lit(uri))
    )


def stream_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream a listing of the non-empty files that arrive under `root`, with the columns of `list_files`."""
    folder = Folder(spark, root)
    stream_df = spark.readStream.load(
        root,
        "binaryFile",
        _BINARY_FILES,
        recursiveFileLookup=True,
        maxFileAge=ANY_FILE_AGE,
    )
    absolute_path = regexp_replace("path", r"\A[^:/]+:(?://[^/]*)?", "")
    return stream_df.select(
        substr(absolute_path, lit(len(folder.plain_path.rstrip("/")) + 2)).alias(
            "stored_path"
        ),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size"),
        lit(folder.uri).alias("root_uri"),
    )


def read_whole_files(listing_df: DataFrame) -> DataFrame:
    """Read each listed file as a single (file_path, file_text) row, for formats that are not splittable."""
    ranges_df = listing_df.selectExpr(
        "*", "0L as start", "size as stop", "stored_path as file_path"
    )
    return _with_text(ranges_df).select("file_path", "file_text")


def read_file_parts(listing_df: DataFrame) -> DataFrame:
    """Read the listed files as parts with file_path, modified_at, file_text, lines_before and opening_lines.

    Parts with no lines are dropped, but at least one part is kept for every file.
    """
    file_window = Window.partitionBy("file_path")
    ranges_df = materialize(
        listing_df.withColumn(
            "file_path",
            regexp_replace("stored_path", r"(?<=\.csv)/part-[0-9]+\.csv\z", ""),
        )
        .withColumn(
            "start", expr(f"explode(sequence(0L, greatest(size - 1, 0), {PART_BYTES}))")
        )
        .withColumn("stop", expr(f"least(start + {PART_BYTES}, size)"))
        .withColumn("is_whole", count("*").over(file_window) == 1)
    )
    ordered_window = file_window.orderBy(length("stored_path"), "stored_path", "start")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leading_lines = collect_list(when(col("lines_before") < 2, col("opening"))).over(
        unbounded_window
    )
    split_parts_df = (
        computed_once(
            _with_text(ranges_df.where("not is_whole")), lines=text_lines("file_text")
        )
        .select(
            *ranges_df.columns,
            size("lines").alias("line_count"),
            F.slice("lines", 1, 2).alias("opening"),
        )
        .withColumn(
            "lines_before", F.sum("line_count").over(ordered_window) - col("line_count")
        )
        .withColumn("opening_lines", F.slice(flatten(leading_lines), 1, 2))
        .withColumn("is_first", row_number().over(ordered_window) == 1)
        .where("line_count > 0 or (is_first and size(opening_lines) = 0)")
    )
    parts_df = ranges_df.where("is_whole").unionByName(
        materialize(split_parts_df), allowMissingColumns=True
    )
    return _with_text(parts_df).select(
        "file_path", "modified_at", "file_text", "lines_before", "opening_lines"
    )


def _with_text(ranges_df: DataFrame) -> DataFrame:
    """Add a file_text column with the lines that begin in the byte range [`start`, `stop`)."""

    @arrow_udf("binary")
    def read_ranges(*columns: pa.Array) -> pa.Array:
        resolve_uri = cache(fs.FileSystem.from_uri)
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            (_read_range(*resolve_uri(uri), *file_range) for uri, *file_range in rows),
            pa.binary(),
        )

    cost_bytes = (
        ranges_df.agg(F.sum(col("stop") - col("start") + _OPENING_COST_BYTES)).first()[
            0
        ]
        or 0
    )
    num_partitions = max(
        cost_bytes // _TASK_BYTES,
        ranges_df.sparkSession.sparkContext.defaultParallelism,
    )
    text = make_valid_utf8(
        read_ranges("root_uri", "stored_path", "start", "stop").cast("string")
    )
    return ranges_df.repartition(num_partitions, "stored_path", "start").withColumn(
        "file_text", text
    )


def _read_range(
    files: fs.FileSystem, base_path: str, path: str, start: int, stop: int
) -> bytes:
    with io.BufferedReader(files.open_input_file(f"{base_path}/{path}")) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        remaining = stop - stream.tell()
        lines = stream.read(remaining - 1) + stream.readline() if remaining > 0 else b""
    # Prefix later parts with a newline, as a byte order mark should only be stripped at the start of a file.
    return b"\n" + lines if start else lines
