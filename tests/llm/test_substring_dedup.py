"""Tests that substring deduplication with sharded automata matches a sliding-window scan. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.batches import WordIndex
from tallyward.llm.substring_dedup import (
    mark_repeated_windows,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    table,
    with_null_and_duplicate_ids,
    split_words,
)


def find_repeated_passage_starts(texts, window):
    seen = set()
    for text in texts:
        words, starts = split_words(text), []
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            starts += [start] * (passage in seen)
            seen.add(passage)
        yield starts


@pytest.mark.parametrize(
    ("window", "block_bytes", "copies_per_shard"),
    [(20, 10**7, 256), (20, 20_000, 2), (3, 50_000, 5)],
)
def test_substring_dedup_matches_brute_force(
    spark, window, block_bytes, copies_per_shard
):
    base_words = prose("story", 3000).split()
    rng = random.Random(2)
    corpus = [
        *(
            f"{prose(seed, 30)} {prose('common', 55)}\n{prose(-seed, seed % 7)}"
            for seed in range(1, 80)
        ),
        *(
            f"{prose(seed, 25)} {prose('slogan', 19)} {prose(-seed, 25)}"
            for seed in range(100, 140)
        ),
        *(
            " ".join(base_words[rng.randrange(2900) :][: rng.randrange(15, 90)])
            for _ in range(60)
        ),
        *[" ".join(base_words)] * 3,
        *(prose(seed, 400, 2) for seed in range(5)),
        *("ha " * 20, "ho " * 21, "hi " * 5000, "a b c " * 8, prose("loop", 27) * 9),
        prose("long", 60_000, 10**6) + " " + prose("long", 30_000, 10**6),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus, strict=True))
    documents_df = table(spark, with_null_and_duplicate_ids(texts))
    result_df = remove_repeated_passages(
        documents_df, window, block_bytes, copies_per_shard
    )
    actual = index_by_id(result_df, "n_words", "n_removed", "removed", "text")

    assert actual.keys() == texts.keys()
    for doc_id, starts in zip(
        sorted(texts),
        find_repeated_passage_starts(map(texts.get, sorted(texts)), window),
    ):
        words, duplicate_positions = split_words(texts[doc_id]), {
            start + offset for start in starts for offset in range(window)
        }
        n_words, n_removed, removed_spans, text = actual[doc_id]
        assert (n_words, n_removed) == (len(words), len(duplicate_positions))
        assert [
            position for span in removed_spans for position in range(*span)
        ] == sorted(duplicate_positions)
        assert split_words(text) == [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        assert duplicate_positions or text == (texts[doc_id] or "")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=30).map(" ".join), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_single_automaton_marks_all_occurrences_after_the_first(texts, window):
    word_index = WordIndex(pa.array(texts))
    repeats = zip(word_index.bounds, find_repeated_passage_starts(texts, window))
    expected = [
        doc_offset + start for doc_offset, starts in repeats for start in starts
    ]
    assert mark_repeated_windows(word_index, window).nonzero()[0].tolist() == expected
