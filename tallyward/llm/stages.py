"""Pipeline stages from raw documents to packed sequences. Every stage except the last returns documents.

A stage takes a SparkSession, the previous stage's output and the corpus folder. All document columns are
preserved; a stage that modifies `text` also recomputes `n_chars` if that column exists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallyward.llm import line_dedup, queries
from tallyward.llm.jaccard_join import find_similar_documents
from tallyward.llm.mixing import repeat_documents
from tallyward.llm.quality import clean_documents
from tallyward.llm.tables import deduplicate_by_key
from tallyward.operators.common.relational import anti_join
from tallyward.runtime import materialize, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run `stages` on the documents in `folder`, writing each output to Parquet for the next stage."""
    df = queries.read_table(spark, folder, "documents")
    for name, stage in stages:
        df = stored(stage(spark, df, folder), name)
    return df


def keep_clean_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Rows are evaluated independently, regardless of id. Null and empty texts are dropped as too short.
    """
    cleaned = clean_documents(_nest_row(docs), carry=["row"])
    return _recompute_n_chars(_unnest_row(cleaned.filter("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each duplicate line only in its first document. Documents with no lines left are kept as empty.

    Ids are unique in the output: null ids are dropped, and the greatest row is kept for each duplicate id.
    """
    deduplicated = line_dedup.apply_bitmaps(
        _nest_row(docs), line_dedup.build_keep_bitmaps(docs), carry=["row"]
    )
    return _recompute_n_chars(_unnest_row(deduplicated))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null and blank texts, such as documents emptied by line deduplication, form a single cluster.
    """
    docs = _deduplicate_documents(docs)
    duplicate_ids = (
        find_similar_documents(docs, link_blank=True)
        .filter("not kept")
        .select("doc_id")
    )
    return _unnest_row(anti_join(_nest_row(docs), materialize(duplicate_ids)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample or upsample each source (including null) to its target share. Copies keep their id."""
    docs = _deduplicate_documents(docs)
    return repeat_documents(docs, queries.weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every piece of every row to a training sequence. An empty text yields only its end token."""
    return queries.packed_pieces(docs)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return _unnest_row(deduplicate_by_key(_nest_row(docs), "doc_id"))


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of all columns (text blanked) to avoid name collisions."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unnest_row(rows: DataFrame) -> DataFrame:
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
