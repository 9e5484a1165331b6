"""Tests that duplicate lines are kept only in the first document that contains them. All texts are synthetic."""

import random
import re
from itertools import compress

import pyarrow as pa

from tallyward.llm.line_dedup import (
    apply_bitmaps,
    first_occurrences,
    build_keep_bitmaps,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    table,
    with_null_and_duplicate_ids,
)
from tests.support.jobs import settings


def brute_force_line_dedup(texts):
    first_doc_ids, expected = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        dedup_keys = [
            re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))
            for line in lines
        ]
        keep_mask = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in dedup_keys
        ]
        kept_lines = list(compress(lines, keep_mask))
        expected[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return expected


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(3)
    line_pool = [prose(seed, 1 + seed % 4) for seed in range(200)]
    line_pool += ["The same footer"] * 100 + [" THE SAME footer\r"]
    line_pool += [
        "",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "🙂" * 9,
        "🙂" * 10,
        "\xa0The same footer",
    ]
    corpus = [
        "\n".join(rng.choices(line_pool, k=n_lines))
        for n_lines in [*range(1, 20)] * 10 + [100_000]
    ]
    corpus += EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus, strict=True))
    documents_df = table(spark, with_null_and_duplicate_ids(texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = apply_bitmaps(documents_df, build_keep_bitmaps(documents_df))
        assert index_by_id(
            result_df, "n_lines", "n_dropped", "text"
        ) == brute_force_line_dedup(texts)


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    rows = [
        (1, "a repeated line\na repeated line"),
        (2, "x\ny\nA repeated line \nz"),
        (3, "a repeated line"),
    ]
    bitmaps_df = build_keep_bitmaps(table(spark, rows))
    assert sorted(bitmaps_df.collect()) == [
        (1, 2, [0, 2]),
        (2, 4, [0, 2, 3, 4]),
        (3, 1, []),
    ]


def test_tracks_first_document_per_hash_across_batches():
    rows = pa.record_batch(
        {
            "hash": [b"a"] * 5 + [b"b"],
            "doc_id": [1, 1, 1, 2, 3, 3],
            "position": range(6),
        }
    )
    output_batches = first_occurrences(iter([rows[:2], rows[2:4], rows[4:]]))
    assert [
        position
        for batch in output_batches
        for position in batch["position"].to_pylist()
    ] == [0, 1, 2, 5]
