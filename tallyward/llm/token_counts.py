"""Per-document token counts, computed without materializing token ids.

A tokenizer splits text into pre-tokens and splits each into pieces independently, so a document's token
count is the sum of frequency * piece count over its pre-tokens. Piece counts are computed once per distinct
pre-token in the corpus and joined to the frequencies. The most frequent pre-tokens, which would be hot keys
in that join, are broadcast and summed map-side; only the rare ones are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length

from tallyward.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    sizes_to_segment_ids,
    sum_segments,
    slice_text_batches,
)
from tallyward.llm.tables import select_deduplicated_texts
from tallyward.llm.tokenizing import Vocabulary, broadcast_vocabulary
from tallyward.operators.common.relational import force_shuffle_join, spread
from tallyward.runtime import stored

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64


def count_tokens(
    documents: DataFrame, vocabulary_path: str, broadcast_limit: int = 100_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document, matching the tokenizer's count.

    Reads `doc_id` and `text`. No special tokens are added, but one that appears literally in a text counts
    as one token. An empty text has zero tokens. At most `broadcast_limit` pre-tokens of up to 64 bytes are
    broadcast; the limit does not affect the result.

    Rows with a null id are dropped, and the greatest row is kept for each duplicate id.
    """
    spark = documents.sparkSession
    get_vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    if not get_vocabulary().has_plain_added_tokens:
        raise ValueError(
            "Counting by pre-token needs added tokens that are single words and match verbatim"
        )
    texts = spread(select_deduplicated_texts(documents))
    piece_counts = stored(
        _count_pieces_per_pre_token(texts, get_vocabulary), "pre-tokens"
    )
    frequent_pre_tokens = spark.sparkContext.broadcast(
        _collect_frequent_pre_tokens(piece_counts, broadcast_limit)
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            yield from _count_pre_token_frequencies(
                batch, get_vocabulary(), frequent_pre_tokens.value
            )

    schema = "doc_id long, n_bytes long, pre_token string, n long"
    terms = stored(texts.mapInArrow(count_frequencies, schema), "terms")
    rare_counts = terms.join(force_shuffle_join(piece_counts), "pre_token").selectExpr(
        "doc_id", "n_bytes", "n * pieces as n"
    )
    partial_counts = (
        terms.filter("pre_token is null").drop("pre_token").unionByName(rare_counts)
    )
    return partial_counts.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
    )


def _count_pieces_per_pre_token(
    texts: DataFrame, get_vocabulary: Callable[[], Vocabulary]
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`uses`) and piece count (`pieces`)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            pre_tokens, _ = get_vocabulary().pre_tokenize(batch["text"])
            frequencies = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {"pre_token": pre_tokens.dictionary, "uses": frequencies}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces", get_vocabulary().count_pieces(batch["pre_token"])
            )

    batch_frequencies = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, uses long"
    )
    corpus_frequencies = batch_frequencies.groupBy("pre_token").agg(
        F.sum("uses").alias("uses")
    )
    return corpus_frequencies.mapInArrow(
        add_piece_counts, "pre_token string, uses long, pieces long"
    )


def _collect_frequent_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` short pre-tokens with their piece counts, using a power-of-two `uses` cutoff."""
    candidates = piece_counts.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    candidates = candidates.withColumn("magnitude", floor(log2("uses")))
    histogram = dict(candidates.groupBy("magnitude").count().collect())
    min_magnitude = next(
        cutoff
        for cutoff in range(65)
        if sum(histogram[bucket] for bucket in histogram if bucket >= cutoff) <= limit
    )
    return (
        candidates.filter(col("magnitude") >= min_magnitude)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_token_frequencies(
    batch: pa.RecordBatch, vocabulary: Vocabulary, frequent_pre_tokens: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for frequent pre-tokens, then a frequency row per rare one."""
    pre_tokens, counts = vocabulary.pre_tokenize(batch["text"])
    dictionary = pre_tokens.dictionary
    codes = pre_tokens.indices.to_numpy()
    pieces_by_code = frequent_pre_tokens["pieces"].take(
        pc.index_in(dictionary, frequent_pre_tokens["pre_token"].cast(pa.string()))
    )
    piece_counts = pieces_by_code.fill_null(-1).to_numpy()[codes]
    columns = ["doc_id", "n_bytes", "pre_token", "n"]
    n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
    subtotals = sum_segments(piece_counts.clip(min=0), sizes_to_offsets(counts))
    yield pa.record_batch(
        [batch["doc_id"], n_bytes, pa.nulls(len(batch), pa.string()), subtotals],
        columns,
    )

    pairs, frequencies = np.unique(
        (sizes_to_segment_ids(counts) * len(dictionary) + codes)[piece_counts < 0],
        return_counts=True,
    )
    text_idx, codes = np.divmod(pairs, max(len(dictionary), 1))
    null_n_bytes = pa.nulls(len(pairs), pa.int64())
    yield pa.record_batch(
        [
            batch["doc_id"].take(text_idx),
            null_n_bytes,
            dictionary.take(codes),
            frequencies,
        ],
        columns,
    )
