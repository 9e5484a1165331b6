"""Unpivot results that are already in a wide DataFrame with one typed column per option."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, when
from pyspark.sql.types import StringType

from tallyward.functions.numbers import clean_percent, is_finite
from tallyward.operators.ingest.contest_files import FIXED_HEADERS, PERCENT_SUFFIX

_PRECINCT_COLUMNS = ["precinct_id", "ward", "precinct"]


def unpivot_wide_table(wide_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Unpivot `wide_df` to one row per input row and option, without a shuffle.

    As in contest files, options are identified by case-sensitive column name, so Yes and YES are distinct.
    For duplicate column names, the first is used. The `carried` columns are passed through, followed by
    precinct_id, ward, precinct, total_votes, option_name, option_votes and option_percent.

    Numbers are converted to absolute values, and default to 0 if null, non-finite or missing a column.
    Strings are parsed as leniently as contest file cells. Raises ValueError if there are no option columns.
    """
    # Reference columns by position, because Spark resolves names case-insensitively.
    positions = {name: wide_df.columns.index(name) for name in wide_df.columns}
    positional_df = wide_df.toDF(
        *[f"c{position}" for position in range(len(wide_df.columns))]
    )
    non_option_columns = {*FIXED_HEADERS, *carried}
    options = [
        name
        for name in positions
        if name not in non_option_columns and not name.endswith(PERCENT_SUFFIX)
    ]
    if not options:
        raise ValueError(f"None of the columns {wide_df.columns} is an option")

    def col(name: str) -> Column:
        return F.col(f"c{positions[name]}")

    def parse_number(name: str, data_type: str) -> Column:
        if name not in positions:
            return lit(0).cast(data_type)
        is_string = isinstance(wide_df.schema[positions[name]].dataType, StringType)
        value = clean_percent(col(name)) if is_string else col(name)
        return when(
            is_finite(value.cast("double")), F.abs(value.cast(data_type))
        ).otherwise(0)

    def build_option_struct(name: str) -> Column:
        return struct(
            lit(name).alias("option_name"),
            parse_number(name, "bigint").alias("option_votes"),
            parse_number(f"{name} {PERCENT_SUFFIX}", "double").alias("option_percent"),
        )

    return positional_df.select(
        *[col(name).alias(name) for name in carried],
        *[
            (col(name) if name in positions else lit(None)).cast("string").alias(name)
            for name in _PRECINCT_COLUMNS
        ],
        parse_number("total", "bigint").alias("total_votes"),
        inline(array(*map(build_option_struct, options))),
    )
