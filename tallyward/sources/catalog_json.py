"""Read and write the election catalog as nested JSON, mapping election key to year, date, label and races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    raise_error,
    struct,
    to_json,
)

from tallyward.functions.csv_text import strip_byte_order_mark
from tallyward.functions.json_text import parse_json


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog as (election_key, entry_json) rows. Fails if a document is not a JSON object.

    A path ending in `.json` is read as a single document, and any other path as JSON Lines.
    """
    is_single_document = path.endswith(".json")
    error_message = f"The catalog at {path} is not a JSON object"
    documents_df = spark.read.text(path, wholetext=is_single_document)
    if is_single_document and documents_df.isEmpty():
        raise ValueError(error_message)
    parse_error = raise_error(lit(error_message))
    entries = coalesce(
        parse_json(strip_byte_order_mark("value"), "map<string, string>"), parse_error
    )
    return documents_df.select(explode(entries).alias("election_key", "entry_json"))


def write_catalog(elections_df: DataFrame, path: str) -> None:
    """Write one `{"<key>": {...}}` document per line to a new directory, so tasks can work in parallel."""
    entry = struct("year", col("election_date").alias("date"), "label", "races")
    document = to_json(create_map("election_key", entry), {"ignoreNullFields": "false"})
    elections_df.select(document).write.text(path)
