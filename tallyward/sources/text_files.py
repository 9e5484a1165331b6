"""Write DataFrame rows to a directory tree with caller-specified file names."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import lru_cache, partial
from gzip import GzipFile
from itertools import groupby
from operator import itemgetter
from typing import Any
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, rlike, when

from tallyward.operators.common.relational import fan_out
from tallyward.sources.folders import Folder

Delimiters = tuple[str, str, str]
NO_DELIMITERS = ("", "", "")

PLAIN_BYTES_SETTING = "spark.tallyward.mostPlainMapBytes"
DEFAULT_PLAIN_BYTES = 512 * 2**20
# Minimum disk space that a file occupies on most file systems.
DISK_BLOCK_BYTES = 4096

_COMPRESSION_LEVEL = 3


def needs_compression(spark: SparkSession, byte_count: int) -> bool:
    """Return whether `byte_count` exceeds the session's size limit for publishing uncompressed maps."""
    return byte_count > int(
        spark.conf.get(PLAIN_BYTES_SETTING, str(DEFAULT_PLAIN_BYTES))
    )


def is_safe_relative_path(file_path: Column | str) -> Column:
    """Check that a relative path stays under its root: no segment is empty, `.`, `..` or an invalid name."""
    return ~rlike(file_path, lit(r"(?:\A|/)(?:\.{0,2}(?:/|\z)|[^/]{256})|\x00"))


def write_text_files(
    df: DataFrame,
    root: str,
    delimiters: Delimiters = NO_DELIMITERS,
    gzipped: bool = False,
) -> int:
    """Write (file_path, piece_no, text) rows to files with exactly those paths and return the file count.

    `delimiters` is the prefix, separator and suffix for each file's pieces. With `gzipped`, files are compressed
    and `.gz` is appended to their names. If `df` has a `lane` column, the shuffle is skipped: it must already be
    partitioned by that column, with each file in a single lane.

    Spark's built-in writers generate their own file names, so each task streams its files out directly. A file
    is moved to its final path only when complete, which makes task retries idempotent. Each file is written by
    a single task, so callers must bound file sizes. `root` must be new: existing output is never overwritten.
    """
    prefix, separator, suffix = (delimiter.encode() for delimiter in delimiters)

    def write_contents(file: pa.NativeFile, chunks: Iterator[bytes]) -> None:
        with (
            GzipFile("", "wb", _COMPRESSION_LEVEL, file, mtime=0)
            if gzipped
            else nullcontext(file)
        ) as out:
            for index, chunk in enumerate(chunks):
                out.write((separator if index else prefix) + chunk)
            out.write(suffix)

    partitioned_df = df if "lane" in df.columns else fan_out(df, "file_path")
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "piece_no").select(
        concat("file_path", lit(".gz" if gzipped else "")).alias("file_path"),
        col("text").cast("binary"),
    )
    return _write_files(
        sorted_df,
        root,
        partial(_concat_pieces_by_file, separator=separator),
        write_contents,
    )


def write_zip_files(members: DataFrame, root: str) -> int:
    """Write each (file_path, name, data) row as a ZIP member, with the guarantees of `write_text_files`."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, dict]]:
        return ((row["file_path"], row) for row in batch.to_pylist())

    def write_contents(file: pa.NativeFile, rows: Iterator[dict]) -> None:
        with ZipFile(file, "w") as out:
            for row in rows:
                member = ZipInfo(row["name"])
                member.external_attr = 0o644 << 16
                out.writestr(member, row["data"], ZIP_DEFLATED, _COMPRESSION_LEVEL)

    sorted_df = fan_out(members, "file_path").sortWithinPartitions("file_path", "name")
    return _write_files(sorted_df, root, split_batch, write_contents)


def _write_files(
    sorted_df: DataFrame,
    root: str,
    split_batch: Callable[[pa.RecordBatch], Iterator[tuple[str, Any]]],
    write_contents: Callable[[pa.NativeFile, Iterator[Any]], None],
) -> int:
    """Group the chunks from `split_batch` by path, write them with `write_contents`, and return the file count."""
    folder = Folder(sorted_df.sparkSession, root)
    if folder.names_in("."):
        raise FileExistsError(f"{root} already holds files")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        chunks = (chunk for batch in batches for chunk in split_batch(batch))
        create_dir = lru_cache(1)(filesystem.create_dir)
        file_count = 0
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            target_path = f"{base_path}/{file_path}"
            parent = target_path.rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            create_dir(parent)
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as out:
                write_contents(out, map(itemgetter(1), file_chunks))
            filesystem.move(temp_path, target_path)
            file_count += 1
        yield pa.record_batch({"files": pa.array([file_count], pa.int64())})

    path_error = raise_error(
        concat(lit("Refusing to write outside the output folder: "), "file_path")
    )
    validated_path = when(
        is_safe_relative_path("file_path"), col("file_path")
    ).otherwise(path_error)
    counts_df = sorted_df.withColumn("file_path", validated_path).mapInArrow(
        write_partition, "files bigint"
    )
    total = counts_df.agg(F.sum("files")).first()[0] or 0
    folder.add_note("_SUCCESS", "")
    return total


def _concat_pieces_by_file(
    batch: pa.RecordBatch, separator: bytes
) -> Iterator[tuple[str, bytes]]:
    """Return (path, concatenated text) for each run of consecutive rows with the same file path."""
    runs = pc.run_end_encode(batch["file_path"])
    pieces = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
    joined = pc.binary_join(pieces, pa.scalar(separator, batch["text"].type))
    return zip(runs.values.to_pylist(), joined.to_pylist())
