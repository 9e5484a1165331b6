"""Tests for layer standardization, Z coordinates, unpivoting, persistent views and map refreshes on synthetic data."""

import json
import math
from pathlib import Path

import pytest
from tallyward.operators.analysis import views
from tallyward.operators.ingest.layers import drop_z_coordinates
from tallyward.operators.ingest.wide_tables import unpivot_wide_table
from tallyward.plans import boundary_loads, result_loads
from tallyward.schemas import RESULT_COLUMNS
from tallyward.sources import lasting_views
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tests.support.archives import assert_same_rows, make_timestamp, collect_tuples
from tests.support.geometry import box, feature, from_wkt, layer, wkt
from tests.support.jobs import get_physical_plan
from tests.support.results import result_rows


def test_layer_standardization_changes_only_precinct_id(spark, build, out):
    extra_properties = {
        "n": 1.5,
        "s": "1.5",
        "t": True,
        "z": None,
        'q"\n': {"a": ["é", 1, {"b": "[x]"}]},
        "e": "",
    }
    id_mapping = {1001: "01001", 1234567: "1234567", " 12": " 12", "": None, None: None}
    polygon_features = [
        {**feature({"ID": raw_id, **extra_properties}, box(0.1, 0)), "id": 7}
        for raw_id in id_mapping
    ]
    features = json.loads(layer(*polygon_features, feature(None), {}))["features"]
    document = {"type": "FeatureCollection", "name": "town", "features": features}
    files = {
        "a/town.geojson": json.dumps(document),
        "cut.geojson": "{",
        "bare.geojson": layer(feature({})),
    }
    archive = build(
        boundary_layers=[(path, 2020, None, text) for path, text in files.items()]
    )
    actual = sorted(
        boundary_loads.standardize_boundary_layers(spark, archive, out).collect()
    )

    expected_ids = [*id_mapping.values(), None, None]
    expected = [
        {
            **item,
            "properties": {
                **(item.get("properties") or {}),
                "precinct_id": precinct_id,
            },
        }
        for item, precinct_id in zip(features, expected_ids, strict=True)
    ]
    assert [row.precinct_id for row in actual] == expected_ids
    assert [json.loads(row.feature_json) for row in actual] == expected
    database = Database(spark, out)
    output_geojson = Path(
        database.edition("standard_layers"), "a/town.geojson"
    ).read_text()
    assert json.loads(output_geojson) == {**document, "features": expected}
    failures_df = database.table("standardizing_failures").read()
    assert_same_rows(
        failures_df, [("cut.geojson", "unreadable"), ("bare.geojson", "no_id_field")]
    )

    standardized_archive = build(
        boundary_layers=[("a.geojson", 2020, None, output_geojson)]
    )
    rerun_df = boundary_loads.standardize_boundary_layers(spark, standardized_archive)
    assert [
        json.loads(row.feature_json) for row in sorted(rerun_df.collect())
    ] == expected


def test_z_coordinates_are_dropped_only_when_requested(spark, build):
    ring_3d = [(x, y, z) for z, (x, y) in enumerate(box(0, 0))]
    rings = [ring_3d, [*ring_3d[:2], *box(0, 0)[2:]], box(0, 0), ring_3d[:-1]]
    text = layer(
        *(feature({"ID": f"P{index}"}, ring) for index, ring in enumerate(rings))
    )
    archive = build(boundary_layers=[("a.geojson", 2020, None, text)])
    rows_2d = sorted(
        collect_tuples(drop_z_coordinates(Archive(spark, archive).layers()))
    )
    expected = [([[box(0, 0)]], 5, dropped_count) for dropped_count in (5, 2, 0)]
    assert [(from_wkt(row[3]), *row[4:]) for row in rows_2d] == [
        *expected,
        (None, None, None),
    ]
    for drop_heights, expected_ids in [(False, ["P2"]), (True, ["P0", "P1", "P2"])]:
        boundaries_df = boundary_loads.load_precinct_boundaries(
            spark, archive, drop_heights=drop_heights
        )
        assert (
            sorted(row.precinct_id for row in boundaries_df.collect()) == expected_ids
        )


def test_wide_table_is_unpivoted_by_column_name(spark):
    columns = [
        "town",
        "precinct_id",
        "total",
        "Yes",
        "YES",
        "Yes Percent",
        "A. `B`, Jr.",
        "ballots",
    ]
    rows = [
        ("x", "01001", -9, 4, None, -44.5, "12 votes", 3),
        (None, None, None, -1, 2, math.nan, None, 3),
    ]
    wide_df = spark.createDataFrame(
        rows, "a string, b string, c int, d int, e long, f double, g string, h int"
    )
    long_df = unpivot_wide_table(wide_df.toDF(*columns), carried=["town"])
    assert long_df.columns == [
        "town",
        *RESULT_COLUMNS[RESULT_COLUMNS.index("precinct_id") :],
    ]
    assert collect_tuples(long_df.drop("ward", "precinct")) == [
        *[
            ("x", "01001", 9, *option)
            for option in [("Yes", 4, 44.5), ("YES", 0, 0), ("A. `B`, Jr.", 12, 0)]
        ],
        *[
            (None, None, 0, *option)
            for option in [("Yes", 1, 0), ("YES", 2, 0), ("A. `B`, Jr.", 0, 0)]
        ],
    ]
    with pytest.raises(ValueError, match="is an option"):
        unpivot_wide_table(wide_df.toDF(*columns).select("precinct_id", "total"))


def test_persistent_views_expose_only_committed_rows_to_other_sessions(
    spark, archive, out
):
    database = Database(spark, out)
    results_df = Archive(spark, archive).results()
    reader_session = spark.newSession()
    database.results.replace(results_df.limit(0))
    lasting_views.publish(database, "lasting")
    assert reader_session.table("lasting.mapping_data").isEmpty()

    database.results.replace(results_df.filter("year < 2015"))
    database.results.replace(results_df)
    database.results.stage(results_df)
    assert "PartitionFilters: [array_contains(" in get_physical_plan(
        reader_session.table("lasting.election_results")
    )
    for name in lasting_views.VIEWS:
        actual_df = reader_session.table(f"lasting.{name}")
        expected_df = getattr(views, name)(results_df)
        assert_same_rows(actual_df, expected_df)
        assert (
            actual_df.toArrow()["year"].to_pylist()
            == expected_df.toArrow()["year"].to_pylist()
        )


def test_archive_election_night_is_idempotent_and_never_falls_back_to_superseded_reports(
    spark, build, out
):
    payloads = [
        (7, "01001", [("Yes", 1)]),
        (7, "01001", [("Yes", 2**31 - 1), ("No", 1)]),
        (7, "park", [("Yes", 0)]),
        (7, None, [("Yes", 1)]),
        (8, "01001", [("Yes", 1)]),
    ]
    reports = [
        (n, election_id, 1, precinct_id, make_timestamp(n), make_timestamp(9), votes)
        for n, (election_id, precinct_id, votes) in enumerate(payloads)
    ]
    archive = build(
        election_catalog=[("7", '{"year": 2025}')], precinct_reports=reports * 2
    )
    for _ in range(2):
        results_df = result_loads.archive_election_night(spark, archive, out)
        assert collect_tuples(results_df) == [
            (1, 2025, None, 7, 1, None, "park", None, None, 0, "Yes", 0, 0.0)
        ]
    quarantine_df = (
        Database(spark, out)
        .table("reports_quarantine")
        .read()
        .select("report_id", "reason")
    )
    assert_same_rows(
        quarantine_df, [(1, "overflow"), (3, "no_precinct_id"), (4, "unknown_election")]
    )


@pytest.fixture
def redistricted(build):
    """Build an archive with one update scenario per contest.

    Contest 1 has updated votes, 2 is reloaded unchanged, 3 has its precinct removed,
    4 has a changed precinct boundary and 5 is new.
    """
    precinct_by_contest = {1: "01001", 2: "01001", 3: "01003", 4: "01004"}
    updated_layer = layer(
        feature({"ID": "01001"}, box(0, 0)), feature({"ID": "01004"}, box(0, 0, 2))
    )
    return build(
        election_results=result_rows(
            *[
                (7, contest, precinct, "Yes", 5)
                for contest, precinct in precinct_by_contest.items()
            ]
        ),
        precinct_geometries=[
            (n, f"0100{n}", 2020, None, wkt([box(0, 0)])) for n in (1, 3, 4)
        ],
        election_catalog=[("7", '{"year": 2020}')],
        contest_files=[
            (
                f"output/7/{contest}.csv",
                make_timestamp(0),
                f"precinct_id,Yes\n01001,{votes}",
            )
            for contest, votes in [(1, 6), (2, 5), (5, 1)]
        ],
        boundary_layers=[("a.geojson", 2020, None, updated_layer)],
    )
