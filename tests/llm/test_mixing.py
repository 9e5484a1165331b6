"""Tests for per-source targets, exponentially tilted sampling rates and rate rounding."""

import math
import random

import pytest

from tallyward.llm import mixing
from tallyward.llm.queries import weighted_mix
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, table, split_words
from tests.support.archives import group_rows

SCHEMA = "doc_id long, text string, source string"


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    # In code point order the weights are 5, 2, 1, 5, 2. Of the 1,500-word budget, "B" is capped at 200, then "a" at 400.
    sizes = {"B": 100, "a": 200, "b": 300, "é": 0, None: 400}
    texts = [
        ("w " * 10, source) for source, size in sizes.items() for _ in range(size // 10)
    ] + [(None, "é")]
    rows = [(doc_id, *fields) for doc_id, fields in enumerate(texts)]
    mix_df = weighted_mix(table(spark, [*rows, rows[0], (None, "no id", "a")], SCHEMA))
    totals_df = mix_df.groupBy("source", "source_size", "target").sum("taken")
    assert mix_df.count() == len(rows)
    assert index_by_id(totals_df, *totals_df.columns[1:]) == {
        "B": (100, 200, 200),
        "a": (200, 400, 400),
        "b": (300, 300, 300),
        "é": (0, 0, 0),
        None: (400, 600, 600),
    }


def test_tilted_rates_meet_targets_and_round_deterministically(spark):
    rng = random.Random(6)
    doc_counts = {"hot": 4000, "up": 700, "few": 25, "full": 100, "unweighted": 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.4)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "hot", 300_000), (-2, "up", None)]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights_df = spark.createDataFrame(
        [("hot", 80), ("up", 30), ("few", 1), ("full", 50)], ["source", "weight"]
    )
    mix_rows, repartitioned_rows = (
        sorted(
            mixing.mix_sources(
                input_df, weights_df, 0.6, 2, documents_per_task=1000
            ).collect()
        )
        for input_df in (sizes_df, sizes_df.repartition(7))
    )
    assert mix_rows == repartitioned_rows
    assert all(
        math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 2)
        for row in mix_rows
    )

    by_source = group_rows(mix_rows, lambda row: row.source)
    budget = 0.6 * sum(row.size for row in mix_rows)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(budget)
    assert by_source["unweighted"][0].target == 0
    for source_rows in by_source.values():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-6
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-9 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_document_size_is_word_count(spark):
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    sizes_df = mixing.measure_documents(table(spark, rows, SCHEMA))
    assert index_by_id(sizes_df, "size") == {
        doc_id: (len(split_words(text)),) for doc_id, text, _ in rows
    }
