"""Substring deduplication with sharded Aho-Corasick automata, keeping each passage's first occurrence.

Scanning every document with every automaton would cost O(corpus size * shards). Instead, each span of text
is routed to the only shard that could match it:

1. The *anchor* (minimizer) of a word window is the minimum hash of its half-length n-grams, so equal windows
   have equal anchors. All anchors are counted. A window whose anchor occurs once cannot match any automaton.
2. A repeated anchor is assigned a shard based on one of its locations. Adjacent anchors choose the same
   location, so a duplicated passage is not split across shards.
3. Each shard verifies which passages repeat over full windows, compiles them into an automaton, and scans
   its text in corpus order. The automaton compares words, so a hash collision cannot cause a removal.
4. Hot anchors are salted across many shards. Each salted shard emits its first occurrence of a window as a
   candidate (`claim`), and an aggregation selects the earliest candidate for each window.
"""

from collections.abc import Callable
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyward.llm.batches import (
    SLICE_BYTES,
    WordIndex,
    sizes_to_offsets,
    ranges_to_mask,
    build_list_array,
    sizes_to_segment_ids,
    ranges,
    find_run_offsets,
    mix_bits,
    bytes_to_strings,
    sum_segments,
    hash_windows,
)
from tallyward.llm.tables import select_deduplicated_texts
from tallyward.operators.common.relational import fan_out

_SHARDS_PER_BLOCK = 4
# Words per location (`place`). Long documents span several locations, so their copies spread across shards.
_PLACE_WORDS = 1024
# The automaton's trie is freed recursively, so its depth has to be bounded.
_PHRASE_WINDOWS = 256
_LETTERS_PER_WORD = 3

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, text string"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    block_bytes: int = SLICE_BYTES,
    copies_per_shard: int = 256,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Reads `doc_id` and `text`. The corpus is ordered by `doc_id`, then by position in the text; windows are
    compared on the original input. Returns one row per document with `doc_id`, `n_words`, `n_removed`, the
    `removed` word ranges (zero-based, half-open), and `text` without those words or their trailing whitespace.
    Texts shorter than a window are unchanged. Text is processed in blocks of `block_bytes`, and anchors with
    more than `copies_per_shard` occurrences are salted; neither setting affects the result.

    Rows with a null id are dropped, and the greatest row is kept for each duplicate id.
    """
    texts = select_deduplicated_texts(documents)
    n_blocks = (
        texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks))
    # The texts are shuffled once; the three passes below reuse that exchange.
    partitioned = fan_out(texts.withColumn("block", block_id), "block")

    def cogroup_with_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        grouped = df.toDF(*df.columns).groupBy("block")
        cogrouped = partitioned.groupBy("block").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, window), schema
        )

    anchors = partitioned.groupBy("block").applyInArrow(
        lambda table: _count_anchors(table, window),
        "block long, anchor long, place long, uses long",
    )
    routes = _assign_anchor_shards(
        anchors, n_blocks * _SHARDS_PER_BLOCK, copies_per_shard
    )
    passages = cogroup_with_texts(
        routes, _extract_passages, "shard long, doc_id long, start long, text string"
    )
    findings = (
        fan_out(passages, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _search_shard(table, window),
            "doc_id long, start long, stop long, claim string",
        )
    )
    return cogroup_with_texts(
        _resolve_first_occurrences(findings).withColumn("block", block_id),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _assign_anchor_shards(
    anchors: DataFrame, n_shards: int, copies_per_shard: int
) -> DataFrame:
    """Assign a `shard` to each repeated anchor in each block. Salted shards have odd ids.

    Anchors are pre-aggregated per block, so even a hot key has just one of a block's tens of thousands of rows.
    """
    by_anchor = Window.partitionBy("anchor")
    totals = {
        "place": F.min("place").over(by_anchor),
        "uses": F.sum("uses").over(by_anchor),
    }
    # Round up to a power of four so that adjacent anchors with similar counts stay on the same shard.
    n_salts = F.pow(
        4, greatest(ceil(log(4.0, col("uses") / copies_per_shard)), lit(0))
    ).cast("long")
    bucket = pmod(xxhash64("place", col("block") % n_salts), lit(n_shards))
    shard = 2 * bucket + (n_salts > 1).cast("long")
    return (
        anchors.withColumns(totals)
        .where("uses > 1")
        .select("block", "anchor", shard.alias("shard"))
    )


def _resolve_first_occurrences(findings: DataFrame) -> DataFrame:
    """Return all repeated window ranges, plus each window's earliest candidate flagged with `is_first`."""
    span = struct("doc_id", "start", "stop")
    candidates = findings.groupBy("claim", when(col("claim").isNull(), span))
    return candidates.agg(F.min(span).alias("found")).selectExpr(
        "found.*", "claim is not null as is_first"
    )


def _find_anchor_runs(
    words: WordIndex, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start word, window count and anchor of each run of windows sharing an anchor."""
    ngram_size = (window + 1) // 2
    ngram_hashes = hash_windows(hashes, ngram_size).view(np.int64)
    min_hashes = ngram_hashes[: max(len(words) - window + 1, 0)].copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(
            min_hashes, ngram_hashes[shift : shift + len(min_hashes)], out=min_hashes
        )
    text_idx, starts = words.windows(window)
    run_offsets = find_run_offsets(text_idx, min_hashes[starts])
    return (
        text_idx[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        np.diff(run_offsets),
        min_hashes[starts[run_offsets[:-1]]],
    )


def _count_anchors(texts: pa.Table, window: int) -> pa.Table:
    words = WordIndex(texts["text"])
    hashes = words.hashes()
    text_idx, starts, window_counts, anchors = _find_anchor_runs(words, hashes, window)
    doc_hashes = (
        mix_bits(texts["doc_id"].to_numpy().view(np.uint64)) >> np.uint64(24)
    ).astype(np.int64)
    # Periodic text repeats windows within a single run, so that run's anchor must count as repeated.
    window_hashes = hash_windows(hashes, window)[ranges(starts, window_counts)]
    is_repeated = (
        pd.Series(window_hashes + sizes_to_segment_ids(window_counts).view(np.uint64))
        .duplicated()
        .to_numpy()
    )
    runs = {
        "anchor": anchors,
        "place": doc_hashes[text_idx]
        + (starts - words.bounds[text_idx]) // _PLACE_WORDS,
        "uses": 1 + (sum_segments(is_repeated, sizes_to_offsets(window_counts)) > 0),
    }
    by_anchor = pa.table(runs).group_by("anchor", use_threads=False)
    totals = by_anchor.aggregate([("place", "min"), ("uses", "sum")])
    block_ids = pa.repeat(texts["block"][0], len(totals))
    return pa.table(
        [block_ids, totals["anchor"], totals["place_min"], totals["uses_sum"]],
        ["block", *runs],
    )


def _extract_passages(texts: pa.Table, routes: pa.Table, window: int) -> pa.Table:
    words = WordIndex(texts["text"])
    text_idx, starts, window_counts, anchors = _find_anchor_runs(
        words, words.hashes(), window
    )
    route_idx = pd.Index(routes["anchor"].to_numpy()).get_indexer(anchors)
    shards = np.append(routes["shard"].to_numpy(), -1)[route_idx]
    run_offsets = find_run_offsets(text_idx, shards)
    is_routed = shards[run_offsets[:-1]] >= 0
    run_starts = run_offsets[:-1][is_routed]
    sizes = sum_segments(window_counts, run_offsets)[is_routed] + window - 1
    return pa.table(
        {
            "shard": shards[run_starts],
            "doc_id": texts["doc_id"].take(text_idx[run_starts]),
            "start": starts[run_starts] - words.bounds[text_idx[run_starts]],
            "text": words.phrases(starts[run_starts], sizes),
        }
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Find repeated window ranges. Salted shards flag all windows and emit first occurrences as candidates."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = WordIndex(passages["text"])
    passage_idx, window_starts = words.windows(window)
    is_repeated = mark_repeated_windows(words, window)[window_starts]
    is_salted = passages["shard"][0].as_py() % 2 == 1
    candidates = np.flatnonzero(~is_repeated & is_salted)
    is_repeated |= is_salted

    run_offsets = find_run_offsets(passage_idx, is_repeated)
    starts, stops = (
        offsets[is_repeated[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    window_idx = np.append(starts, candidates)
    sizes = np.append(stops - starts, np.ones_like(candidates))
    start_in_doc = (
        window_starts[window_idx]
        + (passages["start"].to_numpy() - words.bounds[:-1])[passage_idx[window_idx]]
    )
    candidate_texts = words.phrases(
        window_starts[candidates], np.full(len(candidates), window)
    )
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(passage_idx[window_idx]),
            "start": start_in_doc,
            "stop": start_in_doc + sizes,
            "claim": pa.concat_arrays(
                [pa.nulls(len(starts), pa.string()), candidate_texts]
            ),
        }
    )


def mark_repeated_windows(words: WordIndex, window: int) -> np.ndarray:
    """Return a mask of the words that start a window already seen earlier in these texts."""
    codes = words.codes()
    phrase_starts, window_counts = _find_recurring_phrases(words, codes, window)
    if not len(phrase_starts):
        return np.zeros(len(words), bool)
    letters = _encode_as_letters(codes)
    lengths = window_counts + window - 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, (offset, length) in enumerate(
        zip(phrase_starts.tolist(), lengths.tolist(), strict=True)
    ):
        automaton.add_word(
            letters[offset * _LETTERS_PER_WORD : (offset + length) * _LETTERS_PER_WORD],
            phrase_id,
        )
    automaton.make_automaton()

    matches = [
        np.fromiter(automaton.iter(letters[start:stop]), (np.int64, 2)) + (start, 0)
        for start, stop in pairwise((words.bounds * _LETTERS_PER_WORD).tolist())
    ]
    match_ends, phrase_id = np.concatenate(matches).T
    is_repeated = pd.Series(phrase_id).duplicated().to_numpy()
    starts = (match_ends // _LETTERS_PER_WORD + 1 - lengths[phrase_id])[is_repeated]
    return ranges_to_mask(
        len(words), starts, starts + window_counts[phrase_id[is_repeated]]
    )


def _find_recurring_phrases(
    words: WordIndex, codes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word and window count of each repeated phrase.

    A phrase is a run of windows that always occur together, so matching every occurrence of the phrases
    covers every occurrence of every repeated window.
    """
    text_idx, starts = words.windows(window)
    hashes = hash_windows(mix_bits(codes.view(np.uint64) + 1), window)[starts]
    window_ids, _ = pd.factorize(hashes)
    counts = np.bincount(window_ids)
    first_occurrences = np.flatnonzero(
        np.diff(np.maximum.accumulate(window_ids), prepend=-1)
    )
    # Ids are assigned in order of first occurrence, so the windows of a phrase have consecutive ids.
    successor_counts = np.bincount(
        window_ids[:-1][(np.diff(window_ids) == 1) & (np.diff(text_idx) == 0)],
        minlength=len(counts),
    )
    is_phrase_end = (successor_counts != counts) | (
        successor_counts != np.append(counts[1:], 0)
    )
    is_phrase_end[_PHRASE_WINDOWS - 1 :: _PHRASE_WINDOWS] = True
    offsets = np.append(0, np.flatnonzero(is_phrase_end) + 1)
    is_repeated = counts[offsets[:-1]] > 1
    return (
        starts[first_occurrences[offsets[:-1][is_repeated]]],
        np.diff(offsets)[is_repeated],
    )


def _encode_as_letters(codes: np.ndarray) -> str:
    """Encode each word as three characters from disjoint alphabets, so matches align with word boundaries.

    The automaton scans a node's edges linearly, which would be slow with a single character per word.
    """
    code_points = np.column_stack(
        [1 + codes % 64, 65 + codes // 64 % 64, 129 + codes // 4096]
    )
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _remove_spans(texts: pa.Table, findings: pa.Table, window: int) -> pa.Table:
    words = WordIndex(texts["text"])
    doc_offsets = words.bounds[
        pd.Index(texts["doc_id"].to_numpy()).get_indexer(findings["doc_id"].to_numpy())
    ]
    starts, stops = (
        doc_offsets + findings[name].to_numpy() for name in ("start", "stop")
    )
    is_repeated = ranges_to_mask(len(words), starts, stops)
    is_repeated[starts[findings["is_first"].to_numpy()]] = False
    window_starts = np.flatnonzero(is_repeated)
    is_removed = ranges_to_mask(len(words), window_starts, window_starts + window)

    text_idx = sizes_to_segment_ids(words.counts)
    run_offsets = find_run_offsets(text_idx, is_removed)
    starts, stops = (
        offsets[is_removed[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    text_idx = text_idx[starts]
    doc_offsets = words.bounds[text_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, stops - doc_offsets], ["start", "stop"]
    )
    spans_per_text = np.bincount(text_idx, minlength=len(texts))
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    removed_bytes = (
        np.minimum(next_word_starts, words.byte_bounds[text_idx + 1]) - byte_starts
    )
    remaining_bytes = np.diff(words.byte_bounds) - sum_segments(
        removed_bytes, sizes_to_offsets(spans_per_text)
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_words": words.counts,
            "n_removed": sum_segments(is_removed, words.bounds),
            "removed": build_list_array(spans, spans_per_text),
            "text": bytes_to_strings(
                np.delete(words.data, ranges(byte_starts, removed_bytes)),
                sizes_to_offsets(remaining_bytes),
            ),
        }
    )
