"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are assigned in descending length order, each to the
open sequence with the smallest remaining capacity that fits it. A segment tree over the possible remaining
capacities finds that sequence in logarithmic time. Pieces are hash-partitioned into shards and packed in
parallel; shards have similar length distributions, so they need barely more sequences than a global packing.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyward.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    bytes_to_strings,
    slice_text_batches,
)
from tallyward.llm.tables import select_texts
from tallyward.llm.tokenizing import encode_with_end, broadcast_vocabulary
from tallyward.operators.common.relational import fan_out, spread
from tallyward.runtime import stored


def tokenize_into_pieces(
    documents: DataFrame, vocabulary_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split into pieces of `capacity` tokens; the first may be shorter.

    Reads `doc_id` and `text`. Returns `doc_id`, `piece` (0-based), `start` (token offset in the document),
    `length` and `tokens`, the ids as little-endian unsigned 32-bit integers. An empty text yields one piece
    containing only `end_id`. Null and duplicate ids are kept, so an upsampled document is split once per copy.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            token_ids, n_tokens = encode_with_end(vocabulary(), batch["text"], end_id)
            n_pieces = -(-n_tokens // capacity)
            doc_indices = sizes_to_segment_ids(n_pieces)
            piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
            stops = (
                n_tokens[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(stops, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "tokens": bytes_to_strings(
                        token_ids.astype("<u4"),
                        4 * sizes_to_offsets(lengths),
                        pa.binary(),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return spread(select_texts(documents)).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign `sequence_id` and `offset` to pieces of `length` 1 to `capacity`; other columns pass through.

    Pieces in a sequence are contiguous from offset 0, and sequence ids are opaque. The packer receives
    lengths but no payload. Ties in length are broken by input order, and an out-of-range length is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Store the generated keys so that a task retry cannot assign different ones.
    row_key = monotonically_increasing_id()
    keyed_pieces = stored(
        pieces.select(struct("*").alias("row"), row_key.alias("key")), "pieces"
    )
    lengths = keyed_pieces.select("key", col("row.length").cast("long").alias("length"))
    # A full-length piece fills its own sequence, so it can skip packing.
    partial_pieces = lengths.filter(~col("length").eqNullSafe(capacity))
    shard_id = pmod(
        xxhash64("key"), lit(partial_pieces.count() // pieces_per_shard + 1)
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("key", "ascending")])
        bin_ids, offsets = pack_best_fit(rows["length"].to_numpy().tolist(), capacity)
        return pa.table(
            {"key": rows["key"], "opener": rows["key"].take(bin_ids), "offset": offsets}
        )

    shards = fan_out(partial_pieces.withColumn("shard", shard_id), "shard").groupBy(
        "shard"
    )
    assignments = shards.applyInArrow(pack_shard, "key long, opener long, offset long")
    return keyed_pieces.join(assignments.hint("shuffle_hash"), "key", "left").select(
        "row.*",
        coalesce("opener", "key").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return `sequence_id` and concatenated `tokens`, plus `doc_ids` and `lengths` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.tokens, X'', (so_far, tokens) -> concat(so_far, tokens)) as tokens",
            "pieces.doc_id as doc_ids",
            "pieces.length as lengths",
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack `lengths` in order. Return each item's bin id (the index of the bin's first item) and offset."""
    bins = OpenBins(capacity)
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        bin_id, free_space = bins.take_tightest(length) or (index, capacity)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class OpenBins:
    """Open bins indexed by free space. Each segment tree node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        subtree_max = free_space if self._bins[free_space] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])
