"""Parse ids, years and dates from strings. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    octet_length,
    regexp_substr,
    replace,
    rlike,
    substring_index,
    when,
)

WARD_DIGITS = 2
PRECINCT_DIGITS = 3
ID_DIGITS = WARD_DIGITS + PRECINCT_DIGITS
ZERO_ID = "0" * ID_DIGITS

_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|(?!0000)[0-9]{4})\z"


def is_digits(text: Column | str, at_most: int | None = None) -> Column:
    """Check that `text` consists of one or more ASCII digits, up to `at_most` if given."""
    return rlike(text, lit(rf"\A[0-9]{{1,{at_most or ''}}}\z"))


def parse_id(text: Column | str) -> Column:
    """Parse an election or contest id of 1 to 18 digits as a bigint."""
    return regexp_substr(text, lit(r"\A[0-9]{1,18}\z")).cast("bigint")


def parse_count(text: Column | str) -> Column:
    """Parse a year, ward or precinct number of 1 to 9 digits as an int."""
    return regexp_substr(text, lit(r"\A[0-9]{1,9}\z")).cast("int")


def parse_day(text: Column | str) -> Column:
    """Parse a date in `M/D/YYYY` or `M/D/YY` format, interpreting `YY` as `20YY`."""
    year = lpad(substring_index(text, "/", -1), 4, "20")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return when(
        rlike(text, lit(_DATE_PATTERN)),
        concat_ws("-", year, month_and_day).try_cast("date"),
    )


def zero_fill(text: Column, width: int) -> Column:
    """Left-pad `text` with zeros to `width`. Unlike `lpad`, this never truncates longer values."""
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def restore_leading_zero(precinct_id: Column | str) -> Column:
    """Restore the leading zero that a four-digit id lost when it was parsed as a number."""
    needs_padding = (octet_length(precinct_id) == ID_DIGITS - 1) & is_digits(
        precinct_id
    )
    return concat(when(needs_padding, "0").otherwise(""), precinct_id)


def extract_ward(precinct_id: Column) -> Column:
    """Extract the ward number from a valid precinct id. Return null for generated, unpadded or all-zero ids."""
    is_valid = precinct_id.rlike(rf"\A[0-9]{{{ID_DIGITS},18}}\z") & (
        precinct_id != ZERO_ID
    )
    return when(
        is_valid,
        left(precinct_id, length(precinct_id) - PRECINCT_DIGITS).cast("bigint"),
    )


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def join_precinct_id(ward: Column, precinct: Column) -> Column:
    """Build the `WWPPP` join key from raw ward and precinct strings. Return null if either is null or empty."""
    return concat(
        zero_fill(blank_to_null(ward), WARD_DIGITS),
        zero_fill(blank_to_null(precinct), PRECINCT_DIGITS),
    )


def make_precinct_id(ward: Column, precinct: Column) -> Column:
    """Build the join key from normalized ward and precinct numbers, e.g. ("001", "2") gives 01002."""

    def normalize_part(cell: Column, width: int) -> Column:
        return when(is_digits(cell, at_most=9), zero_fill(ltrim(cell, lit("0")), width))

    return concat(
        normalize_part(ward, WARD_DIGITS), normalize_part(precinct, PRECINCT_DIGITS)
    )
