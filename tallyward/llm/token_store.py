"""ORC storage for a tokenized corpus, supporting stripe-by-stripe scans and lookups by document id.

`documents/` has one row per document. Its files are *shards*: consecutive id ranges, each sorted in ascending
order. ORC stores a stripe's token ids as one run-length encoded integer stream, and a row index and a
Bloom filter on `doc_id` let readers skip files, stripes and row groups. `shards/` records each shard's
offset in the global token stream. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyward.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    build_list_array,
    slice_text_batches,
)
from tallyward.llm.tables import select_deduplicated_texts
from tallyward.llm.tokenizing import encode_with_end, broadcast_vocabulary
from tallyward.operators.common.numbering import with_exclusive_prefix_sum
from tallyward.operators.common.relational import MOST_BROADCAST_KEYS, broadcast_if

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each document, append `end_id`, and write a new store to `folder`. Fails if one exists.

    Reads `doc_id` and `text`. An empty text is stored as just `end_id`. Long texts are not split across rows.

    Rows with a null id are dropped, and the greatest row is kept for each duplicate id.
    """
    spark = documents.sparkSession
    get_vocabulary = broadcast_vocabulary(spark, vocabulary_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            token_ids, counts = encode_with_end(get_vocabulary(), batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": token_offset + sizes_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                    "token_ids": build_list_array(token_ids, counts),
                }
            )
            token_offset += len(token_ids)

    orc_options = {
        "compression": "zstd",
        # This format version uses RLE v2, the more compact integer run-length encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    # Sort before encoding: text is smaller than its token ids, and range sampling would encode it twice.
    sorted_texts = (
        select_deduplicated_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    encoded = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_partition, _DOCUMENTS_SCHEMA
    )
    encoded.write.options(**orc_options).orc(f"{folder}/documents")

    shards = (
        _read(spark, folder, "documents", _DOCUMENTS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    with_exclusive_prefix_sum(shards, ["shard"], "n_tokens", "start").write.orc(
        f"{folder}/shards"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read `doc_id`, `start` (the offset in the global token stream), `n_tokens` and `token_ids`.

    A filter on `doc_id` is pushed down to the files' statistics, row indexes and Bloom filters.
    """
    shards = _read(spark, folder, "shards", _SHARDS_SCHEMA).select("shard", "start")
    shards = broadcast_if(shards.count() <= MOST_BROADCAST_KEYS, shards)
    joined = _read(spark, folder, "documents", _DOCUMENTS_SCHEMA).join(shards, "shard")
    return joined.selectExpr(
        "doc_id", "start + start_in_shard as start", "n_tokens", "token_ids"
    )


def _read(spark: SparkSession, folder: str, table_name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{folder}/{table_name}")
