"""Convert between CSV text and arrays of cells.

Spark's CSV reader applies one header to all files. Here each file has its own header listing its
candidates, so headers must be read as data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    startswith,
    substring,
    transform,
    when,
)

_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_QUOTED_CELL_PATTERN = r'\A"((?:[^"]++|"")*+)"'


def strip_byte_order_mark(text: Column | str) -> Column:
    return substring(text, startswith(text, lit("\ufeff")).cast("int") + 1, 2**31 - 1)


def text_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines. Null input returns an empty array."""
    body = coalesce(strip_byte_order_mark(text), lit(""))
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column | str) -> Column:
    """Split a CSV line into unquoted cells without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), lit('""'), lit('"')
        )
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN)), unquote
    )
    return when(contains(line, lit('"')), cells).otherwise(split(line, ","))


def quote_cell(cell: Column | str) -> Column:
    """Format a cell as CSV, quoting it only when necessary. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(rlike(cell, lit('[,"\r\n]')), quoted).otherwise(coalesce(cell, lit("")))


def join_cells(cells: Column | str) -> Column:
    """Join `cells` into a CSV line. This is the inverse of `split_cells`."""
    return array_join(transform(cells, quote_cell), ",")
