"""Line-level deduplication: keep each repeated line only in the first document that contains it.

Lines are shuffled as 128-bit hashes instead of text. The hashes are range-partitioned and sorted by hash,
document and position, so a single streaming pass sees each line's first document before any other. The result
is a compressed bitmap per document, which can be stored and applied the next time the texts are read.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
)

from tallyward.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    batch_to_columns,
    ranges_to_mask,
    join_lines,
    sizes_to_segment_ids,
    split_lines,
    sum_segments,
    slice_text_batches,
)
from tallyward.llm.tables import select_deduplicated_texts
from tallyward.operators.common.relational import spread
from tallyward.runtime import stored


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_id`, `n_lines` and `keep_runs`, a run-length encoded bitmap of the lines to keep.

    Reads `doc_id` and `text`. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_length` code points is kept only in the lowest `doc_id` containing it,
    including any repeats there. Shorter lines are always kept, and an empty text counts as one short line.

    `keep_runs` lists the line numbers at which the bit flips: [0, 2, 5, 6] keeps lines 0, 1 and 5.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest row.
    """
    hashed = spread(select_deduplicated_texts(documents)).mapInArrow(
        lambda batches: _hash_lines(batches, min_length),
        "doc_id long, position int, hash binary, n_lines long",
    )
    # Range partitioning samples its input first, so store the hashes to avoid hashing the corpus twice.
    lines = stored(hashed, "line-hashes")
    candidates = lines.filter("hash is not null").select("hash", "doc_id", "position")
    sorted_lines = candidates.repartitionByRange("hash").sortWithinPartitions(
        "hash", "doc_id", "position"
    )
    deduplicated = sorted_lines.mapInArrow(
        first_occurrences, "doc_id long, position int"
    )

    kept_lines = deduplicated.unionByName(
        lines.filter("hash is null").drop("hash"), allowMissingColumns=True
    )
    starts = collect_list("position")
    stops = collect_list(col("position") + 1)
    run_bounds = sort_array(
        concat(array_except(starts, stops), array_except(stops, starts))
    )
    return kept_lines.groupBy("doc_id").agg(
        F.max("n_lines").alias("n_lines"), run_bounds.alias("keep_runs")
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter lines by bitmap and return `doc_id`, `text`, the `carry` columns, `n_lines` and `n_dropped`."""
    texts = select_deduplicated_texts(documents, *carry)
    with_bitmaps = texts.join(
        bitmaps.select("doc_id", "keep_runs").hint("shuffle_hash"), "doc_id"
    )
    count_columns = dict.fromkeys(["n_lines", "n_dropped"], lit(None).cast("long"))
    return with_bitmaps.mapInArrow(
        _filter_lines, texts.withColumns(count_columns).schema
    )


def first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows from the first document of each hash. Input must be sorted by hash and document."""
    prev_hash = prev_first_doc_id = None
    for batch in batches:
        hashes = batch["hash"]
        doc_ids = batch["doc_id"].to_numpy()
        is_new_hash = np.append(
            True, pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(zero_copy_only=False)
        )
        first_doc_ids = doc_ids[is_new_hash]
        if hashes[0].as_py() == prev_hash:
            first_doc_ids[0] = prev_first_doc_id
        prev_hash = hashes[-1].as_py()
        prev_first_doc_id = first_doc_ids[-1]
        yield batch.drop_columns("hash").filter(
            doc_ids == first_doc_ids[np.cumsum(is_new_hash) - 1]
        )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per candidate line and one per document with its `n_lines`. Short lines get a null hash.

    Lines are deduplicated within each slice before the shuffle, so even the most frequent line is emitted
    for only one document per slice.
    """
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        lines, line_counts = split_lines(batch["text"])
        doc_indices = sizes_to_segment_ids(line_counts)
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines)).dictionary_encode()
        key_indices = keys.indices.to_numpy()
        is_short = pc.utf8_length(keys.dictionary).to_numpy() < min_length
        key_bytes = keys.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = pa.array(
            list(map(xxhash.xxh3_128_digest, key_bytes)), pa.binary(), mask=is_short
        )
        min_doc_ids = np.full(len(hashes), doc_ids.max())
        np.minimum.at(min_doc_ids, key_indices, doc_ids)

        positions = (
            np.arange(len(lines)) - sizes_to_offsets(line_counts)[doc_indices]
        ).astype(np.int32)
        column_names = ["doc_id", "position", "hash", "n_lines"]
        null_counts = pa.nulls(len(lines), pa.int64())
        line_rows = pa.record_batch(
            [doc_ids, positions, hashes.take(key_indices), null_counts], column_names
        )
        yield line_rows.filter(
            is_short[key_indices] | (doc_ids == min_doc_ids[key_indices])
        )
        null_columns = [
            pa.nulls(len(batch), dtype) for dtype in (pa.int32(), pa.binary())
        ]
        yield pa.record_batch(
            [batch["doc_id"], *null_columns, line_counts], column_names
        )


def _filter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lines, line_counts = split_lines(batch["text"])
        offsets = sizes_to_offsets(line_counts)
        runs = batch["keep_runs"]
        run_bounds = runs.flatten().to_numpy() + np.repeat(
            offsets[:-1], pc.list_value_length(runs).to_numpy()
        )
        keep_mask = ranges_to_mask(len(lines), run_bounds[::2], run_bounds[1::2])
        yield pa.record_batch(
            {
                **batch_to_columns(batch.drop_columns("keep_runs")),
                "text": join_lines(lines, line_counts, keep_mask),
                "n_lines": line_counts,
                "n_dropped": sum_segments(~keep_mask, offsets),
            }
        )
