"""DataFrame helpers shared by the corpus operators."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`. Rows with a null key are dropped, since no result could reference them.

    For duplicate keys, the greatest row is kept, comparing the non-key columns from left to right.
    If there are no duplicates, only the keys are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    non_key_df = rows.drop(key)
    # Map and variant types are not orderable, so compare them as strings.
    sort_columns = [
        col(name).cast("string") if re.search("map<|variant", dtype) else name
        for name, dtype in non_key_df.dtypes
    ]
    max_row = max_by(struct(*non_key_df.columns), struct(*sort_columns))
    return (
        rows.groupBy(key)
        .agg(max_row.alias("row"))
        .select(key, "row.*")
        .select(*rows.columns)
    )


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and `extra_columns`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_columns
    )


def select_deduplicated_texts(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Apply `select_texts` and deduplicate by `doc_id`."""
    return deduplicate_by_key(select_texts(documents, *extra_columns), "doc_id")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash, wide enough that no collisions are expected among a trillion distinct values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))
