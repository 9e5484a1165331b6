"""Tests that the LSH Forest similarity join matches a brute-force all-pairs comparison. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm.jaccard_join import LSHForestConfig, find_similar_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    summarize_components,
    table,
    with_null_and_duplicate_ids,
    split_words,
)


def brute_force_duplicates(texts):
    def build_shingles(words):
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {
        doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    return summarize_components(
        shingles,
        lambda a, b: shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]),
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_words", [2500, 500_000])
def test_links_and_classes_match_brute_force(spark, block_words):
    base_words = prose("story", 600, 10**9).split()
    corpus = [
        *(prose(seed, 60) for seed in range(40)),
        *(
            apply_random_edits(prose("crowd", 150), seed, seed % 5)
            for seed in range(90)
        ),
        *(" ".join(base_words[start : start + 200]) for start in range(0, 400, 15)),
        *(prose("shared", 60) + " " + prose(seed, 25) for seed in range(30)),
        *[prose("copied", 40)] * 100,
        prose("copied", 40).replace(" ", "\n"),
        # Sharing 40 of 50 shingles exactly meets the Jaccard threshold; 39 of 50 falls below it.
        *(" ".join(base_words[500 : 504 + n_shingles]) for n_shingles in (50, 40, 39)),
        prose("long", 120_000),
        apply_random_edits(prose("long", 120_000), 1, 500),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(
        zip(random.Random(1).sample(range(-500, 500), len(corpus)), corpus, strict=True)
    )
    result_df = find_similar_documents(
        table(spark, with_null_and_duplicate_ids(texts)), block_words=block_words
    )
    assert index_by_id(
        result_df, "n_links", "class_id", "kept"
    ) == brute_force_duplicates(texts)


def test_dense_cluster_is_linked_without_pairwise_verification(spark):
    class FailOnVerifyConfig(LSHForestConfig):
        def verify(self, tile, left, right):
            raise AssertionError("Two members of the crowd were compared")

    texts = [
        apply_random_edits(prose("crowd", 200), seed % 900, 1) for seed in range(1000)
    ]
    result_df = find_similar_documents(
        table(spark, list(enumerate(texts))), FailOnVerifyConfig(), block_words=10_000
    )
    assert index_by_id(result_df, "n_links", "class_id") == dict.fromkeys(
        range(1000), (999, 0)
    )


def test_cluster_core_forms_a_clique():
    words = prose("crowd", 204, 10**9).split()
    texts = [
        apply_random_edits(" ".join(words[seed % 13 : 204 - seed % 7]), seed, seed % 4)
        for seed in range(150)
    ]
    block = pa.table(
        {"id": range(150), "copies": [1] * 150, "leader": [0] * 150, "text": texts}
    )
    core_ids = (
        LSHForestConfig()
        .core(block, LSHForestConfig().consensus(block))["id"]
        .to_pylist()
    )
    assert 30 < len(core_ids) < 150
    core_duplicates = brute_force_duplicates(
        {doc_id: texts[doc_id] for doc_id in core_ids}
    )
    assert {n_links for n_links, _, _ in core_duplicates.values()} == {
        len(core_ids) - 1
    }


def test_minhash_collision_rate_matches_jaccard_similarity():
    word_lists = [prose(seed, 104, 10**9).split() for seed in range(400)]
    texts = [" ".join(words[:n_words]) for words in word_lists for n_words in (104, 84)]
    signatures = pa.Table.from_batches(
        LSHForestConfig().sign([pa.record_batch({"id": range(800), "text": texts})])
    )
    hashes = np.frombuffer(
        b"".join(signatures["signature"].to_pylist()), "<u2"
    ).reshape(400, 2, 32, 8)
    same_prefix = np.logical_and.accumulate(hashes[:, 0] == hashes[:, 1], axis=2)
    assert same_prefix.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, 9), abs=0.02
    )
    assert same_prefix[:, :, 5].any(axis=1).all()


def test_sparse_branches_use_shorter_prefixes_than_dense_branches():
    sparse = [[1, 1, 1, 1, label, 0, 0, 0] for label in range(3)]
    dense = [[2, 2, 2, 2, 2, label // 2, label, 0] for label in range(20)]
    paths = [
        np.array([0, *labels], "<u2").tobytes()
        for labels in [[0] * 8, *sparse, *dense, [9] * 8]
    ]
    (assignments,) = LSHForestConfig().climb(
        [pa.record_batch({"id": range(len(paths)), "path": paths})]
    )
    nodes = assignments["node"].to_pylist()
    assert [nodes.count(node) for node in nodes] == [1, *[3] * 3, *[2] * 20, 1]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(threshold=0.4)
