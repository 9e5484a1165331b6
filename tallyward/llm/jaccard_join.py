"""Find near-duplicate texts by the Jaccard similarity of their word shingles, using a MinHash LSH forest.

A text's MinHash signature defines one path in each trie of the forest (Bawa, Condie and Ganesan, 2005). The
tries are stored as one sorted table of paths, in which every node is a contiguous range of rows. Each path is
traversed bottom-up, shortening the prefix that other texts must match, until the forest reaches the target
recall. Traversal continues through sparse branches, where extra candidates are cheap. Texts that stop at the
same node are then compared on their full shingle sets.

Exact duplicates are collapsed before the join. In a large cluster of near-duplicates, each text is compared
once with the cluster's consensus (majority) shingles. Texts close to the consensus form the *core*, which is
provably a clique, so its links are counted without pairwise comparison. The remaining texts are split into
blocks and compared with each other and with the core by matrix multiplication across many tasks. Runtime is
proportional to the cluster size times the number of non-core texts, but the row count is not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    when,
    xxhash64,
)

from tallyward.llm.batches import (
    WordIndex,
    sizes_to_offsets,
    strings_to_bytes,
    build_list_array,
    sizes_to_segment_ids,
    ranges,
    mix_bits,
    bytes_to_strings,
    slice_text_batches,
    hash_windows,
)
from tallyward.llm.links import (
    summarize_cliques,
    collapse_exact_duplicates,
    summarize_links,
    verify_tiles,
)
from tallyward.llm.tables import fingerprint, select_deduplicated_texts
from tallyward.operators.common.relational import (
    fan_out,
    lookup,
    force_shuffle_join,
    semi_join,
    spread,
)
from tallyward.runtime import materialize, stored

# Each text counts as at least this many words, which bounds the number of texts per block.
_MIN_WEIGHT = 250
_MATRIX_COLUMNS = 2048
_MATRIX_ROWS = 256
# Small enough that a slice's shingles stay in the CPU cache across all hash functions.
_SIGNATURE_BATCH_BYTES = 500_000


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH forest parameters.

    A pair exactly at `threshold` is found with probability at least `recall`, and more similar pairs with
    higher probability. Traversal continues past the recall target into nodes with at most `sparse_texts`
    texts, but never to a depth less than `least_depth`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    least_depth: int = 4
    sparse_texts: int = 8

    def __post_init__(self) -> None:
        if self.recall_at(self.least_depth) < self.recall:
            raise ValueError(
                f"A recall of {self.recall} needs more trees or a smaller least_depth"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a `depth`-label prefix in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def shingles(self, words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles and the shingle count per text."""
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        offsets = sizes_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return (
            hash_windows(padded, self.shingle_words)[ranges(offsets[:-1], counts)],
            counts,
        )

    def shingle_sets(
        self, texts: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes and the sorted, distinct (shingle index, text index) pairs."""
        shingles, counts = self.shingles(WordIndex(texts))
        codes, hashes = pd.factorize(shingles.view(np.int64))
        return hashes, *np.divmod(
            np.sort(pd.unique(codes * len(texts) + sizes_to_segment_ids(counts))),
            len(texts),
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with `n_words` and a MinHash `signature` of one 16-bit label per tree and level."""
        num_hashes = self.trees * self.depth
        multipliers = (
            mix_bits(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for batch in slice_text_batches(batches, _SIGNATURE_BATCH_BYTES):
            words = WordIndex(batch["text"])
            shingles, counts = self.shingles(words)
            shingles, offsets = (
                shingles.astype(np.uint32),
                sizes_to_offsets(counts)[:-1][counts > 0],
            )
            minhashes = np.array(
                [
                    np.minimum.reduceat(shingles * factor, offsets)
                    for factor in multipliers
                ]
            )
            labels = np.zeros((len(batch), num_hashes), "<u2")
            labels[counts > 0] = (minhashes ^ (minhashes >> 16)).T
            signatures = bytes_to_strings(
                labels, np.arange(len(batch) + 1) * 2 * num_hashes, pa.binary()
            )
            output = batch.drop_columns("text")
            yield output.append_column("n_words", pa.array(words.counts)).append_column(
                "signature", signatures
            )

    def climb(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Traverse sorted paths bottom-up and yield the final `node` for each `id`, skipping singletons.

        The first and last branches of a batch may continue in another batch. They are always treated as
        dense, so a branch of any size can be split across batches and tasks.
        """
        for batch in batches:
            data, _ = strings_to_bytes(batch["path"])
            paths = data.view("<u2").reshape(len(batch), 1 + self.depth)
            # Column 0 is the tree, so column d is True if a row shares its depth-d node with the previous row.
            same_node = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1)
            nodes = np.vstack(
                [np.zeros(1 + self.depth, int), np.cumsum(~same_node, axis=0)]
            ).T
            is_boundary = np.isin(
                nodes[self.least_depth], nodes[self.least_depth][[0, -1]]
            )

            final_depth = np.zeros(len(batch), int)
            final_size = np.zeros(len(batch), int)
            for depth in range(self.depth, self.least_depth - 1, -1):
                node_size = np.bincount(nodes[depth])[nodes[depth]]
                below_target_recall = (
                    depth == self.depth or self.recall_at(depth + 1) < self.recall
                )
                should_ascend = below_target_recall | (
                    ~is_boundary & (node_size <= self.sparse_texts)
                )
                final_depth[should_ascend], final_size[should_ascend] = (
                    depth,
                    node_size[should_ascend],
                )

            node_hash = np.zeros(len(batch), np.uint64)
            for depth, labels in enumerate(paths.T):
                node_hash = np.where(
                    depth <= final_depth, mix_bits(node_hash + labels + 1), node_hash
                )
            assignments = pa.record_batch(
                {"id": batch["id"], "node": node_hash.view(np.int64)}
            )
            yield assignments.filter(is_boundary | (final_size > 1))

    def verify(
        self, tile: pa.Table, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of the pairs in a tile whose Jaccard similarity meets the threshold."""
        _, shingle_ids, text_ids = self.shingle_sets(tile["text"])
        set_sizes = np.bincount(text_ids, minlength=len(tile))
        intersection_sizes = _count_shared_shingles(shingle_ids, text_ids, left, right)
        for start in range(0, len(intersection_sizes), _MATRIX_ROWS):
            rows = slice(start, start + _MATRIX_ROWS)
            union_sizes = (
                set_sizes[left][rows, None]
                + set_sizes[right]
                - intersection_sizes[rows]
            )
            left_idx, right_idx = np.nonzero(
                intersection_sizes[rows] / union_sizes >= self.threshold
            )
            yield left_idx + start + left.start, right_idx + right.start

    def consensus(self, block: pa.Table) -> pa.Table:
        """Return one row with the block's `leader` and `consensus`, the shingles in over half of its texts."""
        hashes, shingle_ids, _ = self.shingle_sets(block["text"])
        majority = hashes[2 * np.bincount(shingle_ids) > len(block)]
        return pa.table(
            {
                "leader": block["leader"][:1],
                "consensus": build_list_array(majority, np.array([len(majority)])),
            }
        )

    def core(self, block: pa.Table, consensus_table: pa.Table) -> pa.Table:
        """Return the rows of a block that are close enough to the consensus to guarantee pairwise links.

        If a text lacks r of the n consensus shingles and has a extra ones, two texts have an intersection of
        at least n - r1 - r2 and a union of at most n + a1 + a2. Their Jaccard similarity is therefore at
        least the smaller of their two values of (n - 2r) / (n + 2a).
        """
        consensus = consensus_table["consensus"].combine_chunks().flatten().to_numpy()
        hashes, shingle_ids, text_ids = self.shingle_sets(block["text"])
        is_shared = np.isin(hashes, consensus)[shingle_ids]
        shared, extra = (
            np.bincount(text_ids[mask], minlength=len(block))
            for mask in (is_shared, ~is_shared)
        )
        lower_bound = (2 * shared - len(consensus)) / np.maximum(
            len(consensus) + 2 * extra, 1
        )
        return block.select(["id", "copies", "leader"]).filter(
            lower_bound >= self.threshold
        )


def find_similar_documents(
    documents: DataFrame,
    forest: LSHForestConfig | None = None,
    block_words: int = 500_000,
    link_blank: bool = False,
) -> DataFrame:
    """Link the documents whose shingles have a Jaccard similarity of at least the forest's threshold.

    Reads `doc_id` and `text`. Returns one row per document with `doc_id`, `n_links` (number of directly
    linked documents, including exact duplicates), `class_id` (minimum id in its connected component) and
    `kept` (whether it has that id). Words are compared without normalisation. A text shorter than a shingle
    is treated as one shingle. Blank texts are not linked unless `link_blank` is set, which treats them as
    duplicates of each other. Each task holds two blocks of about `block_words` words at a time.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the greatest row.
    """
    forest = forest or LSHForestConfig()
    texts = select_deduplicated_texts(documents).withColumnRenamed("doc_id", "id")
    signatures = (
        spread(texts)
        .withColumn("fingerprint", fingerprint("text"))
        .mapInArrow(
            forest.sign,
            "id long, fingerprint struct<high: long, low: long>, n_words long, signature binary",
        )
    )
    blank_fingerprint = fingerprint(lit("")) if link_blank else None
    dedup_key = when(col("n_words") > 0, col("fingerprint")).otherwise(
        blank_fingerprint
    )
    items = stored(signatures.withColumn("fingerprint", dedup_key), "signatures")
    distinct = collapse_exact_duplicates(items)

    clustered = _assign_leaders(_find_candidates(distinct, forest), distinct)
    cores = _find_cluster_cores(clustered, texts, forest, block_words)
    with_cores = clustered.join(
        force_shuffle_join(cores.select("id", "core")), "id", "left"
    )
    assignments = materialize(
        _assign_block_pairs(_assign_blocks(with_cores, ["leader", "core"], block_words))
    )
    candidate_texts = semi_join(texts, assignments.select("id"))
    copy_counts = force_shuffle_join(distinct.select("id", "copies"))
    tile_rows = candidate_texts.join(copy_counts, "id").join(
        force_shuffle_join(assignments), "id"
    )
    verified = verify_tiles(tile_rows, forest.verify).unionByName(
        summarize_cliques(cores, "core")
    )
    summary = summarize_links(items, distinct, verified)
    return summary.withColumnsRenamed({"id": "doc_id", "component_id": "class_id"})


def _find_candidates(distinct: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return `id` and `node` for each tree in which a text may share a node with another text."""
    width = 2 * forest.depth
    path_exprs = [
        f"concat(X'{tree:04x}', substr(signature, {tree * width + 1}, {width}))"
        for tree in range(forest.trees)
    ]
    paths = distinct.selectExpr(
        "id", f"explode(array({', '.join(path_exprs)})) as path"
    )
    sorted_paths = paths.repartitionByRange("path", "id").sortWithinPartitions(
        "path", "id"
    )
    return materialize(sorted_paths.mapInArrow(forest.climb, "id long, node long"))


def _assign_leaders(candidates: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return `id`, `n_words`, `copies`, `nodes` and `leader` (minimum id within two hops) per candidate."""
    labels = candidates.withColumn("leader", col("id"))
    for _ in range(2):
        node_leaders = labels.groupBy("node").agg(
            F.min("leader").alias("leader"), count("*").alias("texts")
        )
        joined = lookup(candidates, node_leaders.where("texts > 1"), ["node"], "inner")
        leaders = joined.groupBy("id").agg(
            F.min("leader").alias("leader"), collect_list("node").alias("nodes")
        )
        labels = leaders.select("leader", explode("nodes").alias("node"))
    return materialize(
        leaders.join(
            force_shuffle_join(distinct.select("id", "n_words", "copies")), "id"
        )
    )


def _assign_blocks(
    clustered: DataFrame, keys: list[str], block_words: int
) -> DataFrame:
    """Split each `keys` group into blocks, adding `block` and `parts` (the block count, or null if 1)."""
    weight = F.sum(greatest("n_words", lit(_MIN_WEIGHT)))
    large_groups = (
        clustered.groupBy(keys)
        .agg(ceil(weight / block_words).alias("parts"))
        .where("parts > 1")
    )
    salt = expr("pmod(xxhash64(id), coalesce(parts, 1))")
    return lookup(clustered, large_groups, keys).withColumn(
        "block", xxhash64(*keys, salt)
    )


def _find_cluster_cores(
    clustered: DataFrame, texts: DataFrame, forest: LSHForestConfig, block_words: int
) -> DataFrame:
    """Return `id`, `copies` and `core` (the leader id) for texts near a multi-block cluster's consensus.

    The consensus is estimated from one block. A poor estimate adds comparisons but does not affect the links.
    """
    multi_block = _assign_blocks(clustered, ["leader"], block_words).where("parts > 1")
    large_clusters = materialize(multi_block.select("id", "copies", "leader", "block"))
    if large_clusters.isEmpty():
        return large_clusters.selectExpr("id", "copies", "leader as core").limit(0)
    cluster_texts = semi_join(texts, large_clusters.select("id"))
    members = stored(
        cluster_texts.join(force_shuffle_join(large_clusters), "id"), "crowds"
    )
    blocks = large_clusters.select("leader", "block").distinct()
    sample = semi_join(
        members, blocks.groupBy("leader").agg(F.min("block").alias("block"))
    )
    cluster_consensus = sample.groupBy("block").applyInArrow(
        lambda block: forest.consensus(block), "leader long, consensus array<long>"
    )
    block_consensus = lookup(
        blocks, force_shuffle_join(cluster_consensus), ["leader"], "inner"
    )
    cogrouped = (
        fan_out(members, "block")
        .groupBy("block")
        .cogroup(block_consensus.groupBy("block"))
    )
    cores = cogrouped.applyInArrow(
        lambda block, consensus: forest.core(block, consensus),
        "id long, copies long, leader long",
    )
    return materialize(cores.withColumnRenamed("leader", "core"))


def _assign_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return `id`, `block` and `partner` for each block a text shares a node with, except within one core.

    Blocks are first joined to the distinct cores at their node, so pairs within a core are never generated.
    """
    exploded = blocks.select("id", "block", "core", explode("nodes").alias("node"))
    node_blocks = materialize(
        exploded.groupBy("node", "core", "block").agg(collect_list("id").alias("ids"))
    )
    partners = node_blocks.selectExpr("node", "core as other_core", "block as partner")
    core_pairs = lookup(
        node_blocks,
        force_shuffle_join(partners.drop("partner").distinct()),
        ["node"],
        "inner",
    )
    to_verify = core_pairs.where("core is null or core is distinct from other_core")
    block_pairs = lookup(
        to_verify, force_shuffle_join(partners), ["node", "other_core"], "inner"
    )
    ids = array_distinct(flatten(collect_list("ids"))).alias("ids")
    ids_by_pair = (
        block_pairs.where("block != partner or size(ids) > 1")
        .groupBy("block", "partner")
        .agg(ids)
    )
    return ids_by_pair.select("block", "partner", explode("ids").alias("id"))


def _count_shared_shingles(
    shingle_ids: np.ndarray, text_ids: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the shingles that each left text shares with each right text.

    The input (shingle, text) pairs must be distinct and sorted by shingle.
    """
    n_left, n_right = (
        np.bincount(shingle_ids, mask)
        for mask in (text_ids < left.stop, text_ids >= right.start)
    )
    is_shared = (n_left > 0) & (n_right > 0) & (np.bincount(shingle_ids) > 1)
    cols, text_ids = (np.cumsum(is_shared) - 1)[
        shingle_ids[is_shared[shingle_ids]]
    ], text_ids[is_shared[shingle_ids]]
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int32)
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        entries = slice(*np.searchsorted(cols, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((right.stop, cols[entries][-1] - start + 1), np.float32)
        incidence[text_ids[entries], cols[entries] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts
