"""Classify wide CSV files with varying headers and parse their records into cells.

`files` has file_path and file_text, with one row per file or per file part (see `sources.loose_files`).
Headers are stored as array values rather than DataFrame columns, so one query plan handles any number of
files and headers. A file is classified from its first two lines, which are included with each of its parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    when,
)

from tallyward.functions.csv_text import join_cells, split_cells, text_lines
from tallyward.functions.text import parse_id
from tallyward.operators.common.relational import computed_once, lookup
from tallyward.operators.ingest.catalog import RACE_KEY, extract_race_names
from tallyward.schemas import BALLOTS, REGISTERED

# Non-option headers, and the suffix that identifies an option's percent column.
FIXED_HEADERS = (
    "precinct_id",
    "ward",
    "precinct",
    "total",
    "registered",
    "ballots",
    "turnout",
)
PERCENT_SUFFIX = "Percent"

LOADABLE_STATUSES = ["contest", "turnout"]
FAILED_STATUSES = ["empty", "no_precinct_id", "no_options"]

# Records are distributed across tasks in blocks so that one very large file does not cause skew.
RECORDS_PER_BLOCK = 2000
BLOCK_KEY = ["file_path", "records_before"]
IS_FIRST_BLOCK = "records_before = 0"
RECORD_NO_EXPR = "records_before + line_index + 1"

# Columns needed to parse a record: the header width and the index of each cell (-1 if absent).
LAYOUT_COLUMNS = [
    "width",
    "precinct_id_at",
    "ward_at",
    "precinct_at",
    "total_at",
    "option_cells",
]

_CONTEST_PATH_PATTERN = r"\Aoutput/([0-9]{1,18})/([^/.]*)(?:\.[^/]*)?\.csv\z"


def extract_path_ids(files: DataFrame) -> DataFrame:
    """Add election_id, race_key and contest_id from `output/<election>/<contest>[.<anything>].csv`."""
    stem = regexp_extract("file_path", _CONTEST_PATH_PATTERN, 2)
    folder = regexp_extract("file_path", _CONTEST_PATH_PATTERN, 1)
    id_columns = {
        "election_id": parse_id(folder),
        "race_key": stem,
        "contest_id": parse_id(stem),
    }
    return files.withColumns(id_columns)


def split_files(files: DataFrame) -> DataFrame:
    """Replace file_text with the file's `header` cells and first_record, and the row's unparsed `records`.

    records_before is the number of records in earlier parts. It is 0 in exactly one row per file.
    """
    if "lines_before" not in files.columns:
        files = files.selectExpr(
            "*", "0L as lines_before", "cast(null as array<string>) as opening_lines"
        )
    opening_lines = coalesce("opening_lines", "lines")
    header = coalesce(split_cells(get(opening_lines, 0)), array())
    return (
        computed_once(files, lines=text_lines("file_text"))
        .transform(computed_once, header=header, first_record=get(opening_lines, 1))
        .filter("lines_before > 0 or size(lines) > 1 or first_record is null")
        .withColumn(
            "records", expr("if(lines_before > 0, lines, slice(lines, 2, size(lines)))")
        )
        .withColumn("records_before", expr("greatest(lines_before - 1, 0)"))
        .drop("file_text", "lines", "lines_before", "opening_lines")
    )


def explode_blocks(files: DataFrame) -> DataFrame:
    """Explode `records` into one row per block of `lines`. Every file has at least one block."""
    offsets_sql = f"sequence(0, greatest(size(records) - 1, 0), {RECORDS_PER_BLOCK})"
    blocks_sql = f"""
        transform({offsets_sql}, start -> struct(
            records_before + start as records_before, slice(records, start + 1, {RECORDS_PER_BLOCK}) as lines))"""
    return files.selectExpr(
        "* except (records, records_before)", f"inline({blocks_sql})"
    )


def option_columns(header: Column | str) -> Column:
    """Return the distinct option column names in header order."""
    non_fixed_headers = array_except(header, lit(list(FIXED_HEADERS)))
    return F.filter(non_fixed_headers, lambda name: ~name.endswith(PERCENT_SUFFIX))


def describe_files(files: DataFrame) -> DataFrame:
    """Apply `split_files` and add `options` and `content` (contest, turnout or a failure reason)."""
    content_type = expr("""
        case when first_record is null then 'empty'
             when not array_contains(header, 'precinct_id') then 'no_precinct_id'
             when array_contains(header, 'registered') and array_contains(header, 'turnout') then 'turnout'
             when size(options) = 0 then 'no_options'
             else 'contest' end""")
    return computed_once(
        split_files(files), options=option_columns("header")
    ).withColumn("content", content_type)


def attach_election(rows: DataFrame, elections: DataFrame) -> DataFrame:
    """Join the catalog's year and election_date on election_id; `catalogued` is null for unmatched rows."""
    catalog = elections.select(
        "election_key", "year", "election_date", lit(True).alias("catalogued")
    )
    keyed = rows.withColumn("election_key", col("election_id").cast("string"))
    return lookup(keyed, catalog, ["election_key"])


def attach_contest_name(rows: DataFrame, elections: DataFrame) -> DataFrame:
    """Join contest_name on election_key and the raw race_key; null for races missing from the catalog."""
    return lookup(
        rows,
        extract_race_names(elections).withColumnRenamed("race_name", "contest_name"),
        RACE_KEY,
    )


def with_status(rows: DataFrame, elections: DataFrame) -> DataFrame:
    """Replace `content` with the file's status, and add its path ids, year and election_date."""
    status = expr("""
        case when election_id is null then 'ignored'
             when catalogued is null then 'unknown_election'
             when contest_id is null then 'bad_name'
             else content end""")
    enriched = attach_election(extract_path_ids(rows), elections)
    return enriched.withColumn("status", status).drop("content", "catalogued")


def classify_files(files: DataFrame, elections: DataFrame) -> DataFrame:
    """Return one row per file with its status, option and record counts, ids, and election year and date."""
    by_file = describe_files(files).groupBy(
        "file_path", "content", size("options").alias("option_count")
    )
    return with_status(
        by_file.agg(F.sum(size("records")).alias("record_count")), elections
    )


def file_outcomes(classified_files: DataFrame) -> DataFrame:
    """Count the found, loadable and failed files for each catalogued election."""
    status = col("status")
    return (
        classified_files.filter(~status.isin("ignored", "unknown_election"))
        .groupBy("election_id")
        .agg(
            count("*").alias("found"),
            count_if(status.isin(LOADABLE_STATUSES)).alias("succeeded"),
            count_if(status.isin(FAILED_STATUSES)).alias("failed"),
        )
    )


def build_header_inventory(files: DataFrame) -> DataFrame:
    """Return one row per distinct header with its file and record counts."""
    header_stats = (
        split_files(files)
        .filter("size(header) > 0")
        .groupBy("header")
        .agg(
            count_if(expr(IS_FIRST_BLOCK)).alias("file_count"),
            F.sum(size("records")).alias("record_count"),
            F.min("file_path").alias("first_file"),
        )
    )
    return header_stats.select(
        join_cells("header").alias("header_line"),
        size("header").alias("column_count"),
        expr("size(array_distinct(header)) < size(header)").alias("has_repeats"),
        "file_count",
        "record_count",
        "first_file",
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split file_text into blocks of `lines`, each with its file's `content` and `LAYOUT_COLUMNS`.

    A turnout file is treated as a contest with two options, registered and ballots. A file that is
    neither a contest nor a turnout file yields one empty block.
    """

    def build_index_sql(name: str) -> str:
        return f"int(array_position(header, {name})) - 1"

    def build_option_sql(name: str, percent_name: str) -> str:
        return f"""struct(
            {name} as name, {build_index_sql(name)} as votes_at,
            {percent_name} as percent_name, coalesce({build_index_sql(percent_name)}, -1) as percent_at)"""

    registered = build_option_sql(f"'{REGISTERED}'", "string(null)")
    ballots = build_option_sql(f"'{BALLOTS}'", "'turnout'")
    choice = build_option_sql("choice", f"choice || ' {PERCENT_SUFFIX}'")
    layout_sql = {
        "width": "size(header)",
        **{
            f"{name}_at": build_index_sql(f"'{name}'")
            for name in ("precinct_id", "ward", "precinct")
        },
        "total_at": f"""if(content = 'turnout', -1, {build_index_sql("'total'")})""",
        "option_cells": f"""
            if(content = 'turnout',
               array({registered}, {ballots}),
               transform(options, choice -> {choice}))""",
    }
    return (
        computed_once(
            describe_files(files),
            **{name: expr(layout_sql[name]) for name in LAYOUT_COLUMNS},
        )
        .withColumn(
            "records",
            when(col("content").isin(LOADABLE_STATUSES), col("records")).otherwise(
                array()
            ),
        )
        .drop("header", "first_record", "options")
        .transform(explode_blocks)
    )


def split_records(blocks: DataFrame, only: Column | None = None) -> DataFrame:
    """Return one row per record with record_no, `line`, `cells` and is_wide (more cells than the header).

    `only` is an optional predicate on `line`, applied first to avoid parsing lines that are not needed.
    """
    lines = blocks.selectExpr(
        "* except (lines)", "posexplode(lines) as (line_index, line)"
    )
    records = computed_once(
        lines if only is None else lines.filter(only), cells=split_cells("line")
    )
    return records.selectExpr(
        "*", f"{RECORD_NO_EXPR} as record_no", "size(cells) > width as is_wide"
    )
