"""Tests that packing preserves all tokens, respects sequence capacity and matches a linear best-fit search."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tallyward.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, prose, table, token_ids


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 33))
def test_assigns_each_item_to_best_fit_bin(lengths, capacity):
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads.get(bin_id, 0) == best_fit_load
        bin_loads[bin_id] = offset + length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit([9], 8)


def test_sequences_preserve_all_tokens_including_duplicate_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        prose(0, 20_000),
    ]
    texts += [prose(seed, seed) for seed in range(50)]
    rows = [*enumerate(texts), *[(4, "one")] * 40, (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            table(spark, rows), resolve_vocabulary_path("byte_bpe_50k.json"), 2, 64
        ),
        64,
        30,
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        stops = range(len(ids), 0, -64)[::-1]
        starts = [0, *stops[:-1]]
        expected.update(
            (doc_id, piece, start, tuple(ids[start:stop]))
            for piece, (start, stop) in enumerate(zip(starts, stops))
        )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4") for row in sequence_rows
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_df.collect()
    )
    assert max(map(len, sequences.values())) == 64


def test_sharded_sequence_count_is_close_to_global_packing(spark):
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(6, 1.2)) % 1024 + 1 for _ in range(40_000)]
    pieces_df = spark.createDataFrame(
        [(length, "x") for length in lengths], "length long, key string"
    )
    sharded_count = (
        pack_pieces(pieces_df, 1024, pieces_per_shard=5000)
        .select("sequence_id")
        .distinct()
        .count()
    )
    assert sharded_count <= 1.002 * len(
        set(pack_best_fit(sorted(lengths, reverse=True), 1024)[0])
    )
