"""Readers that load the native formats published by election offices as archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, lit, regexp_replace

from tallyward import schemas
from tallyward.functions.csv_text import text_lines
from tallyward.operators.common.relational import lookup
from tallyward.sources.folders import Folder
from tallyward.sources.loose_files import (
    ANY_FILE_AGE,
    list_files,
    read_file_parts,
    read_whole_files,
)
from tallyward.sources.tables import create_empty_df

LAYER_YEARS_FILE = "vintages.csv"
PAGE_LABELS_FILE = "labels.csv"


def scan_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained CSV file. Fails on malformed rows or if the header differs from `schema`."""
    return spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def scan_layers(spark: SparkSession, root: str) -> DataFrame:
    """Read every GeoJSON file under `root`, with its validity years if listed in `<root>/vintages.csv`.

    Listed files that are missing have null text and count as unreadable. A `.geojsonl` file has one
    feature per line and can be any size: it is split into parts, each wrapped in a FeatureCollection.
    """
    if Folder(spark, root).has(LAYER_YEARS_FILE):
        years_df = scan_list(
            spark, f"{root}/{LAYER_YEARS_FILE}", schemas.LAYER_YEARS_SCHEMA
        )
    else:
        years_df = create_empty_df(spark, schemas.LAYER_YEARS_SCHEMA)
    listing_df = list_files(spark, root)
    features = array_join(text_lines("file_text"), ",")
    collection = concat(
        lit('{"type":"FeatureCollection","features":['), features, lit("]}")
    )
    parts_df = read_file_parts(
        listing_df.filter(col("stored_path").endswith(schemas.FEATURE_LINES_EXTENSION))
    )
    files_df = read_whole_files(
        listing_df.filter("stored_path like '%json'")
    ).unionByName(
        parts_df.select("file_path", collection.alias("file_text"), "lines_before"),
        allowMissingColumns=True,
    )
    missing_df = years_df.join(
        listing_df.selectExpr("stored_path as file_path"), "file_path", "left_anti"
    )
    layers_df = lookup(files_df, years_df, ["file_path"]).select(
        *years_df.columns, "file_text", "lines_before"
    )
    return layers_df.unionByName(missing_df, allowMissingColumns=True)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read the elections in `<root>/labels.csv`, left-joined to their `<election_key>.html` pages."""
    labels_df = scan_list(spark, f"{root}/{PAGE_LABELS_FILE}", schemas.PAGE_LABELS)
    join_key = regexp_replace("file_path", r"\.html\z", "").alias("election_key")
    pages_df = read_whole_files(
        list_files(spark, root).filter("stored_path like '%.html'")
    )
    return labels_df.join(
        pages_df.select(join_key, col("file_text").alias("html")),
        "election_key",
        "left",
    )


def scan_turnout_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published turnout sheet as string columns, selected by header name."""
    columns = [
        col(header).alias(name)
        for name, header in schemas.TURNOUT_SHEET_HEADERS.items()
    ]
    return spark.read.csv(path, header=True, escape='"', enforceSchema=False).select(
        *columns
    )


def scan_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read election-night reports from the JSON Lines files under `root`."""
    return spark.read.json(
        root, schemas.PRECINCT_REPORTS_SCHEMA, recursiveFileLookup=True
    )


def stream_reports(spark: SparkSession, root: str) -> DataFrame:
    """Like `scan_reports`, but stream the files as they arrive."""
    reader = spark.readStream.option("maxFileAge", ANY_FILE_AGE)
    return reader.json(root, schemas.PRECINCT_REPORTS_SCHEMA, recursiveFileLookup=True)
