"""Standardize source layers so that they all store their id in the same property and format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, concat, lit, posexplode, stack, when

from tallyward.functions.csv_text import strip_byte_order_mark
from tallyward.functions.json_text import (
    parse_json_members,
    to_json_string,
    get_member,
    build_object_prefix,
    read_json,
)
from tallyward.functions.text import ID_DIGITS, blank_to_null, is_digits, zero_fill
from tallyward.operators.common.relational import computed_once
from tallyward.operators.ingest.layers import FEATURE_KEY
from tallyward.schemas import FEATURE_LINES_EXTENSION

STANDARD_ID = "precinct_id"


def with_json_members(layers: DataFrame) -> DataFrame:
    """Add a `members` column with each document's JSON members, used to re-serialize it."""
    return layers.withColumn(
        "members", parse_json_members(strip_byte_order_mark("file_text"))
    )


def standardize_features(files: DataFrame) -> DataFrame:
    """Return the raw_id, precinct_id and feature_json of each feature.

    `files` is the output of `resolve_ids` for layers passed through `with_json_members`. All-digit ids are
    zero-padded, empty ids become null, and other ids are unchanged.
    """
    feature_texts = read_json(get_member("members", "features"), "array<string>").alias(
        "text"
    )
    raw_id = blank_to_null(col("raw_id"))
    properties = parse_json_members(get_member("members", "properties"))
    feature_json = concat(
        build_object_prefix("members", "properties"),
        build_object_prefix(properties, STANDARD_ID),
        to_json_string(STANDARD_ID),
        lit("}}"),
    )
    return (
        files.select(
            "*",
            posexplode(arrays_zip("raw_ids", feature_texts)).alias("index", "feature"),
        )
        .selectExpr(
            "file_path",
            "int(features_before) + index + 1 as feature_position",
            "feature.*",
        )
        .withColumnRenamed("raw_ids", "raw_id")
        .transform(computed_once, members=parse_json_members("text"))
        .withColumn(
            STANDARD_ID,
            when(is_digits(raw_id), zero_fill(raw_id, ID_DIGITS)).otherwise(raw_id),
        )
        .select(*FEATURE_KEY, "raw_id", STANDARD_ID, feature_json.alias("feature_json"))
    )


def build_layer_fragments(files: DataFrame, features: DataFrame) -> DataFrame:
    """Build the ordered text fragments of each output file.

    These are a header with the non-feature members, the features from `standardize_features`, and a footer.
    """
    is_document = ~col("file_path").endswith(FEATURE_LINES_EXTENSION)
    separator = when(is_document & (col("feature_position") > 1), ",").otherwise("")
    feature_lines = features.select(
        *FEATURE_KEY, concat(separator, "feature_json", lit("\n"))
    )
    header = concat(build_object_prefix("members", "features"), lit("[\n"))
    header_footer = stack(lit(2), lit(0), header, lit(2**31 - 1), lit("]}\n"))
    header_footer_lines = files.filter(is_document).select("file_path", header_footer)
    return feature_lines.union(header_footer_lines).toDF(
        "file_path", "piece_no", "text"
    )
