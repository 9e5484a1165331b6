"""Edge case tests for column expressions. All malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, replace, substring_index

from tallyward.functions import csv_text, json_text, labels, numbers, shapes, text


def apply(spark, function, cases):
    """Apply a column function to each key of `cases` and return a mapping of inputs to results."""
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    return dict(df.select("value", function(col("value"))).collect())


def precinct_id(pair):
    return text.make_precinct_id(
        substring_index(pair, "/", 1), substring_index(pair, "/", -1)
    )


def through_wkt(wkt):
    return shapes.shape_to_wkt(shapes.shape_from_wkt(wkt), shapes.is_multi_wkt(wkt))


TRIANGLE = "((0.0 0.0, 1.0E-5 0.0, 0.1 -2.5, 0.0 0.0))"
WITH_HOLE = (
    "((0.0 0.0, 9.0 0.0, 0.0 9.0, 0.0 0.0), (1.0 1.0, 2.0 1.0, 1.0 2.0, 1.0 1.0))"
)

CASES = {
    "votes": (
        numbers.clean_votes,
        {
            "1,234": 1,
            "-5": 5,
            "12.7": 12,
            "n/a": 0,
            "": 0,
            None: 0,
            "0000000000007": 7,
            "99999999999": None,
        },
    ),
    "percent": (
        numbers.clean_percent,
        {"45.6%": 45.6, ".5": 5.0, "12.": 12.0, "n/a": 0.0, None: 0.0},
    ),
    "two decimals": (
        lambda value: numbers.format_two_decimals(value.cast("double")),
        {
            "2.675": "2.68",
            "0": "0.00",
            "100": "100.00",
            "1e-9": "0.00",
            "12345678.9": "12345678.90",
        },
    ),
    "precinct id": (
        precinct_id,
        {
            "1/2": "01002",
            "50/70": "50070",
            "001/1234": "011234",
            "123/4": "123004",
            "/4": None,
            "x/4": None,
        },
    ),
    "day": (
        text.parse_day,
        {
            "3/7/23": date(2023, 3, 7),
            "02/22/1983": date(1983, 2, 22),
            "2/29/00": date(2000, 2, 29),
            **dict.fromkeys(
                ["2/30/2016", "13/1/20", "3/7/023", " 3/7/23", "3/7/0000", "TBD", None]
            ),
        },
    ),
    "election label": (
        labels.parse_election_label,
        {
            "2016 Primary - Green - 3/17/16": (2016, "3/17/16", "2016 Primary - Green"),
            "Special - TBD": (None, "TBD", "Special"),
            "2020": (2020, "2020", "2020"),
        },
    ),
    "race name": (
        labels.clean_race_name,
        {
            "Governor - DEM": "Governor ",
            "Clerk - GRN": "Clerk - GRN",
            "A - rep": "A - rep",
            "- LIB": "",
        },
    ),
    "race prefix": (
        lambda name: labels.rotate_race_prefix(name, lit("Alderperson")),
        {"Alderperson 1st Ward": "1st Ward Alderperson", "Alderperson": " Alderperson"},
    ),
    "lines": (
        csv_text.text_lines,
        {"\ufeffa\r\n\r\nb\n": ["a", "b"], " \n": [" "], "": [], None: []},
    ),
    "cells": (
        csv_text.split_cells,
        {
            'a,"b, ""c""",': ["a", 'b, "c"', ""],
            '"", x ': ["", " x "],
            'Ann "Nan",1': ['Ann "Nan"', "1"],
        },
    ),
    "strict json": (
        json_text.is_json,
        {
            "{}": True,
            " [1] ": True,
            **dict.fromkeys(["", "{", "{} x", "{},{}", "{}] x", None], False),
        },
    ),
    "strict json strings": (
        json_text.is_json,
        {
            '{"a":\n"it\'s\\n"}': True,
            '{"a": "line\nbreak"}': False,
            '["\t"]': False,
            "{'a': 1}": False,
        },
    ),
    "quoted coordinates": (
        lambda value: replace(
            json_text.quote_number_list(value, "xy"),
            lit(json_text.NUMBER_MARKER),
            lit("~"),
        ),
        {
            '{"xy": [[1, 2],\n[3e1, -4]], "a": 1}': '{"xy": "~[[1, 2],\n[3e1, -4]]", "a": 1}',
            '[{"xy":[]}]': '[{"xy":"~[]"}]',
            '{"xy": [[1], "a"]}': '{"xy": [[1], "a"]}',
            '{"xy": [[1], null]}': '{"xy": [[1], null]}',
        },
    ),
    "wkt": (
        through_wkt,
        {
            f"POLYGON {WITH_HOLE}": f"POLYGON {WITH_HOLE}",
            f"MULTIPOLYGON ({TRIANGLE}, {WITH_HOLE})": f"MULTIPOLYGON ({TRIANGLE}, {WITH_HOLE})",
            " polygon(( 0 0,1e-5\t0 ,\n.1 -2.5,+0. 0) ) ": f"POLYGON {TRIANGLE}",
            **dict.fromkeys(
                [
                    "POINT (1 2)",
                    "POLYGON EMPTY",
                    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
                    None,
                ]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    function, cases = CASES[name]
    assert apply(spark, function, cases) == cases
