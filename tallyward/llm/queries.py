"""Queries that run each corpus operator with production settings on the Parquet tables in a corpus folder.

The folder contains `documents.parquet`, `embeddings.parquet` and `pages.parquet`. When an operator produces
texts or token ids, the query returns their digests so that runs can be compared without transferring the data.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    trim,
)

from tallyward.llm import html_extraction, line_dedup, mixing, packing, token_store
from tallyward.llm.batches import sizes_to_offsets
from tallyward.llm.embedding_dedup import find_near_duplicate_vectors
from tallyward.llm.jaccard_join import find_similar_documents
from tallyward.llm.page_templates import generate_template_pages
from tallyward.llm.quality import clean_documents
from tallyward.llm.substring_dedup import remove_repeated_passages
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.tokenizing import resolve_vocabulary_path
from tallyward.runtime import new_checkpoint_path

TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, its component and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and whether it is kept."""
    cleaned = clean_documents(read_table(spark, folder, "documents")).drop("text")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *metric_columns, "base_failed", "kept"]
    return cleaned.select(*leading_columns, *cleaned.drop(*leading_columns).columns)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's link count and cluster at Jaccard similarity >= 0.8 over five-word shingles."""
    return find_similar_documents(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages seen earlier in the corpus; return word counts and a digest per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    )
    # Skip single spaces: they make up most of the whitespace and are already normalized.
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic pages and pages labelled by markup."""
    pages = read_table(spark, folder, "pages")
    labelled = generate_template_pages(spark).union(
        html_extraction.label_by_markup(pages)
    )
    articles = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(labelled)
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to an ORC token store and read back each document's offset, length and checksum."""

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
        return pa.array(
            [zlib.crc32(flat_ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    store_path = new_checkpoint_path(spark, "token-store")
    documents = read_table(spark, folder, "documents")
    token_store.write_token_store(
        documents, store_path, resolve_vocabulary_path(TRAINING_VOCABULARY), END_ID
    )
    stored_tokens = token_store.read_token_store(spark, store_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    return packed_pieces(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(COUNTING_VOCABULARY),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a mix of 150% of the corpus with source weights 5, 2, 1."""
    mix = weighted_mix(read_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that also occur under a lower `doc_id`; return line counts and a digest per document."""
    documents = read_table(spark, folder, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents, min_length=10)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def weighted_mix(documents: DataFrame) -> DataFrame:
    """Compute the source mix for `documents` with production settings."""
    sizes = mixing.measure_documents(documents)
    return mixing.mix_sources(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_COPIES,
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack `documents` with production settings, replacing each piece's tokens with a checksum."""
    pieces = packing.tokenize_into_pieces(
        documents, resolve_vocabulary_path(TRAINING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
