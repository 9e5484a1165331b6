"""Parse and validate the merged turnout sheet: one row per precinct, with counts and geometry as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, rint, when

from tallyward.functions.numbers import (
    PERCENT_TOLERANCE,
    share,
    parse_strict_double,
    parse_strict_int,
)
from tallyward.functions.shapes import point_count
from tallyward.operators.common.relational import computed_once
from tallyward.operators.geography.overlay import join_by_centroid
from tallyward.operators.geography.spatial import with_shape

_INTEGER_COLUMNS = ["ward", "precinct", "registered_voters", "ballots_cast"]
_FLOAT_COLUMNS = ["shape_leng", "shape_area", "turnout"]


def parse_sheet(sheet: DataFrame) -> DataFrame:
    """Parse the sheet into typed columns. Unparseable values become null; such geometry is kept in bad_geometry."""
    has_shape = isnotnull("shape")
    return with_shape(sheet).select(
        *[
            parse_strict_double(name).alias(name)
            for name in ("shape_leng", "shape_area")
        ],
        "ward_preci",
        *[parse_strict_int(name).alias(name) for name in ("ward", "precinct")],
        when(has_shape, col("geometry_wkt")).alias("geometry_wkt"),
        point_count("shape").alias("point_count"),
        *[
            parse_strict_int(name).alias(name)
            for name in ("registered_voters", "ballots_cast")
        ],
        parse_strict_double("turnout").alias("turnout"),
        "ward_precinct",
        when(~has_shape, col("geometry_wkt")).alias("bad_geometry"),
    )


def find_suspect_cells(sheet: DataFrame) -> DataFrame:
    """Find numeric cells that `parse_sheet` would alter or set to null, or that are inconsistent with their row."""
    voters = parse_strict_int("registered_voters")
    ballots = parse_strict_int("ballots_cast")
    cells = sheet.withColumn("counted_turnout", 100 * share(ballots, voters)).unpivot(
        ["ward_precinct", "ward_preci", "counted_turnout"],
        _INTEGER_COLUMNS + _FLOAT_COLUMNS,
        "column_name",
        "cell",
    )
    column_name = col("column_name")
    value = col("value")
    computed_turnout = col("counted_turnout")
    problem = (
        when(expr("coalesce(trim(cell), '') = ''"), "empty")
        .when(isnull(value), "not_a_number")
        .when(
            column_name.isin(_INTEGER_COLUMNS) & isnull(parse_strict_int("cell")),
            "overflow",
        )
        .when(column_name.isin(_INTEGER_COLUMNS) & (value != rint(value)), "rounded")
        .when(
            (column_name == "ballots_cast") & (computed_turnout > 100), "exceeds_voters"
        )
        .when(
            (column_name == "turnout")
            & (F.abs(value - computed_turnout) > PERCENT_TOLERANCE),
            "mismatch",
        )
    )
    return (
        computed_once(cells, value=parse_strict_double("cell"))
        .select(
            "ward_precinct",
            "ward_preci",
            "column_name",
            "cell",
            problem.alias("problem"),
        )
        .filter("problem is not null")
    )


def turnout_map(parsed_sheet: DataFrame) -> DataFrame:
    """Select the columns needed to render a turnout map."""
    return parsed_sheet.select(
        "ward", "precinct", "turnout", col("geometry_wkt").alias("geometry")
    )


def match_by_location(sheet: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each sheet row by centroid to the stored precinct in each vintage, and flag whether their ids match."""
    return join_by_centroid(
        sheet.select("ward_preci", "geometry_wkt"), boundaries
    ).selectExpr(
        "ward_preci",
        "valid_from_year",
        "precinct_geometry_id",
        "precinct_id",
        "coalesce(ward_preci = precinct_id, false) as same_id",
    )
