"""Unpivot wide records into long-format results with one row per precinct and option."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    rlike,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyward import schemas
from tallyward.functions.arrays import let
from tallyward.functions.csv_text import split_cells
from tallyward.functions.numbers import (
    COUNT_PATTERN,
    PERCENT_PATTERN,
    clean_percent,
    clean_votes,
)
from tallyward.functions.text import blank_to_null
from tallyward.operators.common.relational import computed_once, spread
from tallyward.operators.ingest.contest_files import (
    BLOCK_KEY,
    LOADABLE_STATUSES,
    split_into_blocks,
    split_records,
    with_status,
)

WIDE_RECORD = "wide_record"
OVERFLOW = "overflow"

_REJECT_SCHEMA = "struct<line_index int, is_wide boolean, lost array<string>>"
_MAX_PATTERN_COLUMNS = 250


def _cell(index_column: str) -> Column:
    return get("cells", col(index_column))


def unpivot_records(records: DataFrame) -> DataFrame:
    """Return one row per record and option with cleaned counts, excluding those in `find_block_rejects`.

    Each percentage is read from its own record, so duplicate or missing precinct ids cannot misalign it.
    """
    precinct_columns = {
        name: blank_to_null(_cell(f"{name}_at"))
        for name in ("precinct_id", "ward", "precinct")
    }
    return (
        computed_once(
            records.filter("not is_wide"),
            **precinct_columns,
            total_votes=clean_votes(_cell("total_at")),
        )
        .selectExpr("*", "posexplode(option_cells) as (option_no, option)")
        .transform(computed_once, option_votes=clean_votes(_cell("option.votes_at")))
        .filter("total_votes is not null and option_votes is not null")
        .withColumn("option_name", col("option.name"))
        .withColumn("option_percent", clean_percent(_cell("option.percent_at")))
        .drop("option_cells", "line", "cells", "option", "is_wide")
    )


def find_block_rejects() -> Column:
    """Return a block's fully or partially rejected records as an array of (line_index, is_wide, lost).

    `lost` has one entry per option: the option name if its row is rejected, otherwise null.
    """

    def build_reject(cells: Column, line_index: Column) -> Column:
        def overflows(index: Column) -> Column:
            return isnull(clean_votes(get(cells, index)))

        def name_if_rejected(option: Column) -> Column:
            return when(
                is_wide | overflows(col("total_at")) | overflows(option.votes_at),
                option["name"],
            )

        is_wide = size(cells) > col("width")
        return struct(
            line_index, is_wide, transform("option_cells", name_if_rejected)
        ).cast(_REJECT_SCHEMA)

    def check_line(line: Column, line_index: Column) -> Column:
        # Only split lines that could be rejected: those with ten consecutive digits or too many commas.
        comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
        is_suspect = (comma_count >= col("width")) | line.rlike("[0-9]{10}")
        return when(
            is_suspect,
            let(split_cells(line), lambda cells: build_reject(cells, line_index)),
        )

    return F.filter(
        transform("lines", check_line), lambda reject: exists(reject.lost, isnotnull)
    )


def conform_results(rows: DataFrame) -> DataFrame:
    """Select and cast `rows` to the results table schema, filling missing columns with null."""
    existing_columns = set(rows.columns)
    columns = [
        (col(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schemas.RESULTS_SCHEMA)
    ]
    return rows.select(*columns)


def union_results(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_lossy_cells(files: DataFrame, elections: DataFrame) -> DataFrame:
    """Find cells in loadable files that would be altered or rejected on load, and records with too many fields."""
    checks_sql = """filter(concat(
        array(struct('total' as column_name, total_at as index, true as is_count)),
        transform(option_cells, o -> struct(o.name as column_name, o.votes_at as index, true as is_count)),
        transform(option_cells, o ->
            struct(o.percent_name as column_name, o.percent_at as index, false as is_count))
    ), c -> c.index >= 0)"""
    checked_cells_sql = """
        transform(checks, c -> struct(c.column_name, c.is_count, nvl(get(cells, c.index), '') as cell))"""
    blocks = spread(split_into_blocks(files), *BLOCK_KEY)
    blocks = computed_once(
        blocks, clean_line=_clean_line_pattern(), checks=expr(checks_sql)
    )
    records = split_records(blocks, only=~rlike("line", "clean_line")).drop(
        "clean_line"
    )
    cells = (
        with_status(records, elections)
        .filter(col("status").isin(LOADABLE_STATUSES))
        .selectExpr("*", f"inline_outer(if(is_wide, null, {checked_cells_sql}))")
    )
    cell, is_count = col("cell"), col("is_count")
    is_well_formed = when(is_count, cell.rlike(rf"\A{COUNT_PATTERN}\z")).otherwise(
        cell.rlike(rf"\A{PERCENT_PATTERN}\z")
    )
    problem = (
        when(col("is_wide"), WIDE_RECORD)
        .when(cell == "", "empty")
        .when(~cell.rlike(COUNT_PATTERN), "no_digits")
        .when(is_count & isnull(clean_votes(cell)), OVERFLOW)
        .when(~is_well_formed, "altered")
    )
    findings = cells.select(
        "file_path", "record_no", "column_name", "cell", problem.alias("problem")
    )
    return findings.filter("problem is not null")


def _clean_line_pattern() -> Column:
    """Build a regex matching the lines of a block whose counts and percentages are all plain numbers."""

    def build_cell_pattern(index: Column) -> Column:
        is_count = (index == col("total_at")) | array_contains(
            "option_cells.votes_at", index
        )
        is_percent = array_contains("option_cells.percent_at", index)
        return (
            when(is_count, "[0-9]{1,9}+")
            .when(is_percent, f"(?>{PERCENT_PATTERN})")
            .otherwise('[^,"]*+')
        )

    cell_patterns = transform(expr("sequence(0, width - 1)"), build_cell_pattern)
    line_pattern = concat(lit(r"\A"), array_join(cell_patterns, ","), lit(r"\z"))
    # The regex engine recurses per cell, so wider files get a never-matching pattern and every line is split.
    return when(col("width") <= _MAX_PATTERN_COLUMNS, line_pattern).otherwise("(?!)")
