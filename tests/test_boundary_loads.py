"""Tests for loading the boundary table and turnout sheet. All malformed files and cells are synthetic."""

import json
import re
import shutil
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from unittest.mock import Mock

import pytest
from tallyward.plans import boundary_checks, boundary_loads
from tallyward.plans.boundary_checks_sql import FEATURES
from tallyward.sources.database import Database
from tallyward.sources.tables import Table
from tests.support import geometry
from tests.support.archives import (
    assert_same_rows,
    group_rows,
    query,
    read,
    collect_tuples,
)
from tests.support.geometry import (
    BoundaryMap,
    box,
    feature,
    from_geojson,
    from_wkt,
    layer,
    wkt,
)


def read_layer_features(archive):
    """Yield (row, features) for each parseable layer file, in load order."""
    for row in sorted(
        read(archive, "boundary_layers"), key=itemgetter("valid_from_year", "file_path")
    ):
        try:
            features = json.loads(row["file_text"])["features"]
        except (KeyError, TypeError, ValueError):
            continue
        if isinstance(features, list):
            yield row, features


def compute_expected_load(archive):
    """Return the new rows as {(vintage, ID): (end year, shape)} in load order, and repair counts per vintage."""
    sql = f"""with {FEATURES}
        select file_path, list(raw_id order by feature_position) from features group by all"""
    raw_ids_by_file = dict(collect_tuples(query(archive, sql)))
    rows = {}
    repair_counts = defaultdict(Counter)
    for file, features in read_layer_features(archive):
        raw_ids, year = (
            raw_ids_by_file.get(file["file_path"], []),
            file["valid_from_year"],
        )
        lengths = (
            sorted(map(len, raw_ids))
            if all(raw_id and raw_id.isdigit() for raw_id in raw_ids)
            else []
        )
        pad_width = 5 if max(lengths, key=lengths.count, default=0) == 4 else 0
        for raw_id, shape in zip(
            raw_ids, (from_geojson(item.get("geometry")) for item in features)
        ):
            if shape:
                key = (raw_id or "").zfill(pad_width)
                counts = repair_counts[year]
                counts.update(features=1, padded=int(key != (raw_id or "")))
                if prefix := {"": "GEN", "0": "ZERO", "00000": "ZERO"}.get(key):
                    counts[prefix] += 1
                    key = f"{prefix}{counts[prefix]:03d}"
                counts["dropped" if (year, key) in rows else "new"] += 1
                rows.setdefault((year, key), (file["valid_to_year"], shape))
    return rows, repair_counts


def test_load_overwrites_only_incoming_vintages(spark, archive, out):
    stored, (new_rows, repair_counts) = BoundaryMap(archive), compute_expected_load(
        archive
    )
    actual = sorted(
        collect_tuples(boundary_loads.load_precinct_boundaries(spark, archive, out))
    )
    unchanged_rows = sorted(
        tuple(row.values())
        for row in stored.rows.values()
        if row["valid_from_year"] not in repair_counts
    )
    assert [row[:5] for row in actual[: len(unchanged_rows)]] == unchanged_rows
    numbered_rows = enumerate(new_rows.items(), max(stored.rows) + 1)
    inserted_rows = [
        (geometry_id, key, year, *rest)
        for geometry_id, ((year, key), rest) in numbered_rows
    ]
    assert [
        (*row[:4], from_wkt(row[4])) for row in actual[len(unchanged_rows) :]
    ] == inserted_rows
    assert all(
        row[5] == (from_wkt(row[4]) and len(geometry.points(from_wkt(row[4]))))
        for row in actual
    )

    expected_repairs = [
        (
            year,
            *(
                counts[metric]
                for metric in ("features", "padded", "GEN", "ZERO", "dropped", "new")
            ),
        )
        for year, counts in repair_counts.items()
    ]
    assert_same_rows(
        Database(spark, out).table("boundary_repairs").read(), expected_repairs
    )
    assert_same_rows(
        boundary_loads.boundary_id_repairs(spark, archive), expected_repairs
    )


def test_reload_diff(spark, archive):
    boundaries, (new_rows, repair_counts), expected = (
        BoundaryMap(archive),
        compute_expected_load(archive),
        [],
    )
    stored_ids = group_rows(
        sorted(boundaries.rows),
        lambda key: (
            boundaries.rows[key]["valid_from_year"],
            boundaries.rows[key]["precinct_id"],
        ),
    )
    for key in new_rows.keys() | {key for key in stored_ids if key[0] in repair_counts}:
        if key in new_rows and key in stored_ids:
            change = (
                "same"
                if boundaries.shapes.get(stored_ids[key][-1]) == new_rows[key][1]
                else "reshaped"
            )
        else:
            change = "added" if key in new_rows else "removed"
        expected.append((*key, len(stored_ids.get(key, [])), change))
    assert_same_rows(boundary_loads.vintage_reload_diff(spark, archive), expected)


def test_shape_audit(spark, archive):
    def classify_problem(geojson):
        if geojson is None:
            return "no_geometry"
        if not isinstance(geojson, dict) or geojson.get("type") not in (
            "Polygon",
            "MultiPolygon",
        ):
            return "wrong_type"
        if not (shape := from_geojson(geojson)):
            return "bad_ring"
        if any(abs(x) > 180 or abs(y) > 90 for x, y in geometry.points(shape)):
            return "out_of_range"
        return (
            "self_crossing"
            if any(map(geometry.crosses_itself, geometry.rings(shape)))
            else None
        )

    expected = [
        (file["file_path"], position, classify_problem(item.get("geometry")))
        for file, features in read_layer_features(archive)
        for position, item in enumerate(features, 1)
    ]
    audit_df = boundary_checks.boundary_shape_audit(spark, archive)
    assert_same_rows(audit_df, [row for row in expected if row[2]])


def test_profile_preserves_numeric_literals_and_tolerates_malformed_features(
    spark, build
):
    properties = '{"ID" : 1.50, "b": -0, "a": 1E3, "c": ": 2.0", "d": "\\": 3", "e": true, "f": {"b":1}}'
    text = f'{{"features": [{{"properties": {properties}}}, 5, null]}}'
    profile_df = boundary_checks.profile_boundary_layers(
        spark, build(boundary_layers=[("a.geojson", 2020, None, text)])
    )
    expected_properties = 'ID=1.50; a=1E3; b=-0; c=: 2.0; d=": 3; e=true; f={"b":1}'
    assert collect_tuples(profile_df) == [("a.geojson", None, 3, expected_properties)]


def make_square_layer(year, *ids):
    features = [feature({"ID": key}, box(x, 0)) for x, key in enumerate(ids)]
    return f"{year}.geojson", year, None, layer(*features)


STORED_BOUNDARIES = [
    (9, "00000", 2010, 2013, None),
    (4, "old", 2014, 2021, wkt([box(0, 0)])),
    (5, "old", 2022, None, "POINT (1 2)"),
]


def collect_boundary_ids(rows):
    return sorted(row[:3] for row in collect_tuples(rows))


def test_initial_load_repairs_ids_in_file_order_and_reload_assigns_new_surrogate_keys(
    spark, build, out
):
    no_geometry_layer = ("x.geojson", 2030, None, layer(feature({"ID": "1"})))
    truncated_layer = ("y.geojson", 2030, None, "{")
    invalid_id_layer = make_square_layer(2014, "", 0, "01001", None, "00000", "01001")
    archive = build(
        boundary_layers=[invalid_id_layer, no_geometry_layer, truncated_layer]
    )
    precinct_ids = ["GEN001", "ZERO001", "01001", "GEN002", "ZERO002"]
    for first_id in (1, 6):
        loaded_df = boundary_loads.load_precinct_boundaries(spark, archive, out)
        assert collect_boundary_ids(loaded_df) == [
            (row_id, key, 2014) for row_id, key in enumerate(precinct_ids, first_id)
        ]
    quarantine_df = Database(spark, out).table("boundary_quarantine").read()
    assert_same_rows(
        quarantine_df,
        [
            ("x.geojson", 1, 2030, "no_geometry"),
            ("y.geojson", None, 2030, "unreadable"),
        ],
    )


def test_vintages_pending_recovery_are_not_listed_as_unused(
    spark, build, out, monkeypatch
):
    archive = build(boundary_layers=[make_square_layer(2014, "a")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            Table, "folders_outside", Mock(side_effect=OSError("made-up failure"))
        )
        boundary_loads.load_precinct_boundaries(spark, archive, out)
    assert Database(spark, out).boundaries.read().isEmpty()
    for unused_folder in Database(spark, out).unused_folders():
        shutil.rmtree(unused_folder)
    assert collect_boundary_ids(
        boundary_loads.load_precinct_boundaries(spark, archive, out)
    ) == [(1, "a", 2014)]


def parse_numeric_cell(text, as_integer=False):
    if not re.fullmatch(
        r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *", text or ""
    ):
        return None
    rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return (
        (rounded if -(2**31) <= rounded < 2**31 else None)
        if as_integer
        else float(text)
    )


def check_turnout_table(spark, archive, out):
    expected = []
    for row in read(archive, "turnout_sheet"):
        shape = from_wkt(row["geometry_wkt"])
        ward, precinct, *voter_counts = (
            parse_numeric_cell(row[name], True)
            for name in ("ward", "precinct", "registered_voters", "ballots_cast")
        )
        *shape_metrics, turnout = (
            parse_numeric_cell(row[name])
            for name in ("shape_leng", "shape_area", "turnout")
        )
        geometry_fields = (
            shape and row["geometry_wkt"],
            shape and len(geometry.points(shape)),
        )
        expected.append(
            (
                *shape_metrics,
                row["ward_preci"],
                ward,
                precinct,
                *geometry_fields,
                *voter_counts,
                turnout,
                row["ward_precinct"],
            )
        )
    assert_same_rows(boundary_loads.load_turnout_table(spark, archive, out), expected)
    expected_extract = [(row[3], row[4], row[9], row[5]) for row in expected]
    database = Database(spark, out)
    assert_same_rows(database.table("turnout_map").read(), expected_extract)
    assert_same_rows(
        boundary_loads.turnout_map_extract(spark, archive), expected_extract
    )
    failures_df = database.table("turnout_geometry_failures").read()
    assert failures_df.count() == sum(row[5] is None for row in expected)


def test_turnout_table(spark, archive, out):
    check_turnout_table(spark, archive, out)


def test_turnout_load_handles_numeric_edge_cases(spark, build, out):
    fractions = ["12.0", "12.7", "2.5", "-2.5", " +.5 ", "5.", "2.49999999999999999999"]
    extremes = [
        "1e3",
        "1E-400",
        "0e400",
        "1e400",
        "2147483647.49",
        "2147483647.5",
        "-2147483648.4",
    ]
    non_numeric = [
        "n/a",
        "1,204",
        "45.6%",
        "",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "١",
    ]
    sheet = [(*[cell] * 9, None) for cell in fractions + extremes + non_numeric]
    check_turnout_table(spark, build(turnout_sheet=sheet), out)


def test_turnout_sheet_audit_reports_each_problem_type(spark, build):
    invalid_row = ("1-2", "01002", " ", "2.5", "10", "12", "12.0", "1,204", "3e9", None)
    overflow_row = ("1-3", "01003", "3e9", "3.0", "0", "12", "50", "1.5", "1.5", None)
    audit_df = boundary_loads.turnout_sheet_audit(
        spark, build(turnout_sheet=[invalid_row, overflow_row])
    )
    expected = [
        ("ward", " ", "empty"),
        ("precinct", "2.5", "rounded"),
        ("ballots_cast", "12", "exceeds_voters"),
        ("turnout", "12.0", "mismatch"),
        ("shape_leng", "1,204", "not_a_number"),
        ("ward", "3e9", "overflow"),
    ]
    assert_same_rows(audit_df.select("column_name", "cell", "problem"), expected)
