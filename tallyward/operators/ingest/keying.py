"""Add precinct_id, the join key between results and boundaries, to raw contest files.

Key columns are detected from a file's first two lines. Records are then keyed in blocks so that a very
large file is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    isnull,
    lit,
    nullif,
    rlike,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallyward.functions.csv_text import join_cells, split_cells
from tallyward.functions.text import make_precinct_id
from tallyward.operators.common.relational import computed_once, fan_out, lookup
from tallyward.operators.ingest.contest_files import (
    BLOCK_KEY,
    IS_FIRST_BLOCK,
    explode_blocks,
    split_files,
)

KEY_HEADER = "precinct_id"
OLD_ID_HEADERS = ["id", "ID"]
SAMPLE_SIZE = 5


def find_column(header: Column | str, keyword: str) -> Column:
    """Return the index of the first header equal to `keyword`, else the first containing it, ignoring case.

    Exact matches take precedence because a candidate name such as Edward also contains "ward".
    """

    def find_first_match(pattern: str) -> Column:
        position = array_position(
            transform(header, lambda name: rlike(name, lit(pattern))), True
        )
        return nullif(position, lit(0))

    return (
        coalesce(
            find_first_match(rf"(?i)\A{keyword}\z"), find_first_match(f"(?i){keyword}")
        )
        - 1
    ).cast("int")


def _is_id_substring_match(name: Column) -> Column:
    return (
        name.rlike("(?i)id")
        & ~name.isin(OLD_ID_HEADERS)
        & ~name.rlike(rf"(?i)\A{KEY_HEADER}\z")
    )


def resolve_key_columns(raw_files: DataFrame) -> DataFrame:
    """Apply `split_files`, prepend "id" to headers with an unnamed id column, and add ward_at and precinct_at.

    id_was_unnamed is inferred from the first record. If a later record is inconsistent, the file fails anyway.
    """
    first_record_width = array_size(split_cells("first_record"))
    key_indices = {
        f"{name}_at": find_column("header", name) for name in ("ward", "precinct")
    }
    return (
        computed_once(
            split_files(raw_files),
            id_was_unnamed=first_record_width.eqNullSafe(size("header") + 1),
        )
        .withColumn(
            "header", expr("if(id_was_unnamed, array_prepend(header, 'id'), header)")
        )
        .transform(computed_once, **key_indices)
    )


def _build_keyed_blocks(raw_files: DataFrame) -> DataFrame:
    """Return one row per block with its `lines`, their parsed cells as `rows`, `new_ids` and any `problem`."""

    def derive_precinct_id(cells: Column) -> Column:
        """Return the id, an empty string if ward or precinct is missing, or null for a malformed record."""
        ward, precinct = (
            get(cells, col(index_column)) for index_column in ("ward_at", "precinct_at")
        )
        is_blank_or_numeric = concat_ws("\n", ward, precinct).rlike(
            r"\A[0-9]{0,9}(?:\n[0-9]{0,9})?\z"
        )
        extra_cells = size(cells) - size("header")
        has_valid_width = when(col("id_was_unnamed"), extra_cells == 0).otherwise(
            extra_cells <= 0
        )
        return when(
            has_valid_width,
            coalesce(make_precinct_id(ward, precinct), when(is_blank_or_numeric, "")),
        )

    problem_sql = """
        case when ward_at is null or precinct_at is null then 'no_key_columns'
             when exists(new_ids, id -> id is null) then 'bad_record' end"""
    return (
        fan_out(explode_blocks(resolve_key_columns(raw_files)), *BLOCK_KEY)
        .transform(computed_once, rows=transform("lines", split_cells))
        .transform(computed_once, new_ids=transform("rows", derive_precinct_id))
        .withColumn("problem", expr(problem_sql))
    )


def add_precinct_keys(raw_files: DataFrame, drop_any_id: bool = False) -> DataFrame:
    """The parts of each file without its old id column and with precinct_id, or else with their `problem`.

    `drop_any_id` also drops every header that merely contains "id", candidates named David included.
    """

    def should_keep_column(index: Column) -> Column:
        name = get("names", index)
        is_old_id = name.isin(OLD_ID_HEADERS)
        return ~(is_old_id | _is_id_substring_match(name) if drop_any_id else is_old_id)

    def build_output_cells(cells: Column, new_id: Column) -> Column:
        return transform(
            "kept",
            lambda i: when(get("names", i) == KEY_HEADER, new_id).otherwise(
                get(cells, i)
            ),
        )

    def format_csv_line(line: Column, cells: Column) -> Column:
        # Quoting can only be needed if the input line contained quotes.
        return when(line.contains('"'), join_cells(cells)).otherwise(
            array_join(cells, ",", "")
        )

    column_names = concat("header", array_except(array(lit(KEY_HEADER)), "header"))
    header = join_cells(expr("transform(kept, at -> names[at])"))
    lines = zip_with(
        "lines", zip_with("rows", "new_ids", build_output_cells), format_csv_line
    )
    file_text_sql = (
        f"concat_ws('\\n', if({IS_FIRST_BLOCK}, new_header, null), new_lines, '')"
    )
    return (
        computed_once(_build_keyed_blocks(raw_files), names=column_names)
        .transform(
            computed_once,
            kept=F.filter(expr("sequence(0, size(names) - 1)"), should_keep_column),
        )
        .transform(
            computed_once, new_header=header, new_lines=when(isnull("problem"), lines)
        )
        .selectExpr(
            "file_path",
            f"if(problem is null, {file_text_sql}, null) as file_text",
            f"if({IS_FIRST_BLOCK}, 0, records_before + 1) as lines_before",
            f"if({IS_FIRST_BLOCK}, null, array(new_header, get(new_lines, 0))) as opening_lines",
            "problem",
        )
    )


def get_failed_files(parts: DataFrame) -> DataFrame:
    """Return file_path and `reason` for each file where `add_precinct_keys` failed on any part."""
    return (
        parts.filter("problem is not null")
        .groupBy("file_path")
        .agg(F.max("problem").alias("reason"))
    )


def get_valid_parts(parts: DataFrame) -> DataFrame:
    """Return the parts of files with no failures, ready to be read as contest files."""
    return lookup(parts, get_failed_files(parts), ["file_path"], "left_anti").drop(
        "problem"
    )


def assemble_keyed_files(parts: DataFrame) -> DataFrame:
    """Combine the parts from `add_precinct_keys` into one row per file: file_path, status and keyed_text."""
    problem = F.max("problem")
    text = array_join(
        sort_array(collect_list(struct("lines_before", "file_text"))).file_text, ""
    )
    return parts.groupBy("file_path").agg(
        coalesce(problem, lit("keyed")).alias("status"),
        when(isnull(problem), text).alias("keyed_text"),
    )


def build_key_report(raw_files: DataFrame) -> DataFrame:
    """Build a dry-run report with one row for each file that can be keyed."""
    block_sample = struct(
        "records_before", F.slice("new_ids", 1, SAMPLE_SIZE).alias("ids")
    )
    leading_samples = collect_list(
        when(col("records_before") < SAMPLE_SIZE, block_sample)
    )
    sample_ids = F.slice(flatten(sort_array(leading_samples).ids), 1, SAMPLE_SIZE)
    return (
        _build_keyed_blocks(raw_files)
        .groupBy(
            "file_path",
            get("header", col("ward_at")).alias("ward_column"),
            get("header", col("precinct_at")).alias("precinct_column"),
            "id_was_unnamed",
        )
        .agg(
            F.max(size(F.filter("header", _is_id_substring_match))).alias(
                "columns_at_risk"
            ),
            expr("sum(size(new_ids) - size(array_remove(new_ids, '')))").alias(
                "keyless_records"
            ),
            array_join(sample_ids, ",").alias("sample_ids"),
            F.max("problem").alias("problem"),
        )
        .filter("problem is null")
        .drop("problem")
    )
