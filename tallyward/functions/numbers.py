"""Parse numbers from raw cells and compute shares from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    lit,
    regexp_extract,
    regexp_substr,
    trim,
    try_divide,
    when,
)

# Patterns used to extract values from count and percent cells when loading results.
COUNT_PATTERN = r"[0-9]+"
PERCENT_PATTERN = r"[0-9]+\.?[0-9]*"

# Published percentages have two decimal places, so allow a rounding error of just over 0.005.
PERCENT_TOLERANCE = 0.00501

DECIMAL_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"


def clean_votes(cell: Column) -> Column:
    """Parse the first digit sequence ("1,204" gives 1). Return 0 if absent, or null on 32-bit overflow."""
    return concat(lit("0"), _first_match(cell, COUNT_PATTERN)).try_cast("int")


def clean_percent(cell: Column) -> Column:
    """Parse the first unsigned decimal number ("45.6%" gives 45.6). Return 0 if absent."""
    return concat(lit("0"), _first_match(cell, PERCENT_PATTERN)).cast("double")


def _first_match(cell: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(cell, lit("")), pattern, 0)


def parse_strict_double(cell: Column | str) -> Column:
    """Parse the cell as a double, returning null unless the entire trimmed value is numeric."""
    return _extract_decimal_text(cell).cast("double")


def parse_strict_int(cell: Column | str) -> Column:
    """Parse like `parse_strict_double`, rounding half away from zero. Return null on 32-bit overflow."""
    text = _extract_decimal_text(cell)
    magnitude = F.abs(text.cast("double"))
    # Round directly from the text, since casting to double could turn a value near .5 into an exact tie.
    return when(magnitude < 0.25, 0).when(
        magnitude < 2.0**32, text.try_cast("decimal(38, 0)").try_cast("int")
    )


def _extract_decimal_text(cell: Column | str) -> Column:
    return regexp_substr(trim(cell), lit(rf"\A{DECIMAL_PATTERN}\z"))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null unless `denominator` is positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def format_two_decimals(number: Column) -> Column:
    """Format `number` with exactly two decimal places, rounding half up."""
    return coalesce(
        number.try_cast("decimal(38, 2)").cast("string"), format_string("%.2f", number)
    )


def is_finite(number: Column | str) -> Column:
    return F.abs(number) < float("inf")
