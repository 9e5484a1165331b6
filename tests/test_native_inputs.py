"""Test the CLI and unpacked archives in the formats election offices deliver. All data is synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tallyward import cli, schemas
from tallyward.jobs import find_jobs
from tallyward.plans import catalog, deliveries, result_loads
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tests.support.archives import assert_same_rows, read, collect_tuples, write_files
from tests.support.geometry import box, feature, layer

LEVY_CSV = "ward,precinct,total,Yes,No,precinct_id\r\n9,21,25,20,5,09021\r\n"
BOUNDARY_GEOJSON = layer(
    feature({"ID": 9021}, box(0, 0)), feature({"ID": 9022}, box(1, 0))
)
LAYER_YEARS_CSV = (
    "file_path,valid_from_year,valid_to_year\na.geojson,2014,\nb.json,2010,2013\n"
)
CATALOG = {
    "7": {"year": 2016, "date": "11/3/2016", "races": {"1": "Levy", "2": "Mayr"}}
}

FILES = {
    "election_catalog.json": "\ufeff" + json.dumps(CATALOG, indent=2),
    "manual_elections.json": '{"1": {"year": 1983}}',
    "catalog_patches.csv": "patch_id,election_key,patch_kind,race_key,patch_text\n1,7,set,2,Mayor\n",
    "election_pages/labels.csv": "election_key,label_text\n8,2020 General - 1/2/20\n9,2021 Lost - 1/2/21\n",
    "election_pages/8.html": "<select id=race><option value=3>Clerk</select>",
    "contest_files/output/7/1.csv": LEVY_CSV,
    "contest_files/output/7/3.csv": "",
    "contest_files/output/7/100% é+ notes.csv": "",
    "contest_files/output/7/50%25 é+ notes.csv": LEVY_CSV,
    "raw_contest_files/output/7/2.csv": 'ward,precinct,David,"Bo, Jr."\nw1,9,22,3,4\nw2,9,23,1,1\n',
    "boundary_layers/vintages.csv": LAYER_YEARS_CSV,
    "boundary_layers/a.geojson": json.dumps(json.loads(BOUNDARY_GEOJSON), indent=1),
    "boundary_layers/new/unlisted.geojson": BOUNDARY_GEOJSON,
}


@pytest.fixture
def loose(tmp_path):
    return write_files(tmp_path / "loose files", FILES)


def test_classifies_every_contest_file(spark, loose):
    expected = [
        ("output/7/1.csv", "contest", 1, 2),
        ("output/7/3.csv", "empty", 0, 0),
        ("output/7/100% é+ notes.csv", "bad_name", 0, 0),
        ("output/7/50%25 é+ notes.csv", "bad_name", 1, 2),
    ]
    assert_same_rows(deliveries.classify_contest_files(spark, loose), expected)


def test_builds_catalog_from_saved_pages(spark, loose):
    actual_df = catalog.build_election_catalog(spark, loose).select(
        "election_key", "year", "race_name"
    )
    assert_same_rows(
        actual_df, [("1", 1983, None), ("8", 2020, "Clerk"), ("9", 2021, None)]
    )


@pytest.mark.parametrize("damaged", ['{"7": {"year": 2016}', ""])
def test_load_fails_on_malformed_catalog(spark, loose, out, damaged):
    Path(loose, "election_catalog.json").write_text(damaged)
    with pytest.raises(Exception, match="is not a JSON object"):
        result_loads.load_election_results(spark, loose, out)
    assert not Database(spark, out).results.exists


def test_appends_staged_delivery_to_new_database(spark, loose, out):
    staging_dir = f"{out}.prepared"
    catalog.patch_election_catalog(spark, loose, staging_dir)
    result_loads.key_contest_files(spark, loose, staging_dir)
    actual_df = result_loads.append_new_contests(spark, staging_dir, out).filter(
        "option_name = 'David'"
    )
    expected = [(1, "Mayor", "09022", 3), (2, "Mayor", "09023", 1)]
    assert_same_rows(
        actual_df.select("result_id", "contest_name", "precinct_id", "option_votes"),
        expected,
    )


def test_turnout_sheet_round_trips_through_csv(spark, archive, tmp_path):
    rows = [
        [row[column] or None for column in schemas.TURNOUT_SHEET_HEADERS]
        for row in read(archive, "turnout_sheet")
    ]
    with open(tmp_path / "turnout_sheet.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            line[::-1] for line in [[*schemas.TURNOUT_SHEET_HEADERS.values()], *rows]
        )
    assert_same_rows(Archive(spark, tmp_path).turnout_sheet(), list(map(tuple, rows)))


def test_cli_builds_and_queries_database(spark, loose, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(["run", "build_election_database", loose, out, "--save", f"{out}.report"])
    report_df = spark.read.parquet(f"{out}.report").select(
        "contest_name", "option_votes", "mapped_precincts"
    )
    assert sorted(collect_tuples(report_df)) == [("Levy", 25, 1), ("Mayor", 9, 1)]

    cli.main(
        [
            "sql",
            out,
            "select precinct_id from results_with_geometry where geometry_wkt is null",
        ]
    )
    assert "09023" in capsys.readouterr().out
    cli.main(["run", "referendum_outcomes", out])
    assert "passed" in capsys.readouterr().out


def test_packed_archive_matches_source_files(spark, loose, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(["pack", loose, out])
    for read_table in (
        Archive.catalog,
        Archive.patches,
        Archive.pages,
        Archive.contest_files,
        Archive.layers,
    ):
        assert_same_rows(
            read_table(Archive(spark, out)), read_table(Archive(spark, loose))
        )


def test_cli_describes_and_sets_job_options(spark, loose, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(["describe", "key_contest_files"])
    assert "ARCHIVE DATABASE [--set drop_any_id=false]" in capsys.readouterr().out

    cli.main(["run", "key_contest_files", loose, out, "--set", "drop_any_id=true"])
    keyed_csv = Path(
        Database(spark, out).edition("keyed_files"), "output/7/2.csv"
    ).read_text()
    assert keyed_csv.startswith('ward,precinct,"Bo, Jr.",precinct_id\n')
    for invalid_option, expected_error in [
        ("drop=true", "has no option drop"),
        ("drop_any_id=yes", "such as false"),
    ]:
        with pytest.raises(SystemExit):
            cli.main(["run", "key_contest_files", loose, out, "--set", invalid_option])
        assert expected_error in capsys.readouterr().err


def test_cli_lists_jobs_and_requires_database_directory(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(find_jobs())
    with pytest.raises(SystemExit):
        cli.main(["run", "load_election_results", "archive"])
    assert "needs a database folder" in capsys.readouterr().err
