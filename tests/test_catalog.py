"""Tests for building and patching the election catalog. All pages, including malformed ones, are synthetic."""

import json
import random
from html import escape
from pathlib import Path

from tallyward.operators.ingest.catalog import apply_patches, flatten
from tallyward.plans.catalog import build_election_catalog, patch_election_catalog
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tests.support.archives import assert_same_rows, group_rows, read, collect_tuples

EXPECTED_RACES_BY_PAGE = {
    '<select id="race"><option value=" 4 "> Clerk - DEM </option></select>': {
        "4": "Clerk "
    },
    "<SELECT ID=race><OPTION VALUE=1>A &amp; B<Option value='2'>C&#39;s</SELECT>": {
        "1": "A & B",
        "2": "C's",
    },
    "<select id=race><option>First<option value=''>Last</select>": {"0": "Last"},
    "<select id=race><option value=1>Mayor\r\n(vote for one)</option></select>": {
        "1": "Mayor"
    },
    "<select id=race><option value=1>\nMayor</option></select>": {"1": ""},
    "<select id=race><!-- <option value=1>Old --><option value=2>N<!-- - -->ew</select>": {
        "2": "New"
    },
    "<select id=race><optgroup><option value=1>A</optgroup>x<option value=2>B": {
        "1": "A",
        "2": "B",
    },
    '<select title="a>b" id=race><option value=1>A</select><option value=2>Outside': {
        "1": "A"
    },
    "<div id=race><select><option value=1>A</select></div><select><option value=2>B</select>": {
        "1": "A"
    },
    "<script>'<select id=race><option value=1>A</select>'</script>": {},
    "<select id=Race><option value=1>A</select><select data-id=race><option value=2>B</select>": {},
    "<h1>502 Bad Gateway</h1>": {},
    None: {},
}


def read_published_catalog(spark, out):
    """Read the published catalog directly from its part files, bypassing the Spark reader."""
    part_files = Path(Database(spark, out).edition("election_catalog")).glob("part-*")
    documents = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().split("\n")
        if line
    ]
    return {key: entry for document in documents for key, entry in document.items()}


def test_html_parsing_follows_browser_rules(spark, build, out):
    pages = [
        (str(key), "2016 Primary - Green - 3/17/16", html)
        for key, html in enumerate(EXPECTED_RACES_BY_PAGE)
    ]
    catalog_df = build_election_catalog(spark, build(election_pages=pages), out)
    metadata = {"year": 2016, "date": "3/17/16", "label": "2016 Primary - Green"}
    expected = {
        key: {**metadata, "races": EXPECTED_RACES_BY_PAGE[html]}
        for key, _, html in pages
    }
    assert read_published_catalog(spark, out) == expected
    expected_rows = [
        (key, *metadata.values(), *race)
        for key, entry in expected.items()
        for race in entry["races"].items() or [(None, None)]
    ]
    assert_same_rows(catalog_df, expected_rows)


def make_messy_page(races, rng):
    """Render `races` as HTML with random tag case, quoting, closing tags and extraneous markup."""
    parts = []
    for key, name in races.items():
        tag = rng.choice(["option", "OPTION", "Option"])
        quote = rng.choice(['"', "'", ""])
        parts += [
            rng.choice(
                [
                    "",
                    f"<option value={key}>Stale name",
                    "<!-- <option value=99>Withdrawn -->",
                ]
            ),
            f"<{tag} value={quote}{key}{quote}>  {escape(name)}",
            rng.choice(["", "</b>", " \r\n(vote for one)"]),
            rng.choice(["", f"</{tag}>"]),
        ]
    ward_select = "<select id=ward><option value=1>Ward 1</select>"
    return f"<p>Results<p><form>{ward_select}<select id=race>{''.join(parts)}</select>{ward_select}"


def test_races_round_trip_through_malformed_html(spark, build, out):
    rng = random.Random(6)
    names = [
        "Mayor",
        "Parks & <Trails>",
        'The "Levy"',
        "Clerk's Office",
        "Émile Ó",
        "𝒵 &amp; Co",
    ]
    races_by_election = {
        str(election): {
            str(key): rng.choice(names)
            for key in rng.sample(range(1, 50), rng.randint(0, 8))
        }
        for election in range(60)
    }
    pages = [
        (key, "2020 General - 1/2/20", make_messy_page(races, rng))
        for key, races in races_by_election.items()
    ]
    build_election_catalog(spark, build(election_pages=pages), out)
    assert {
        key: entry["races"] for key, entry in read_published_catalog(spark, out).items()
    } == races_by_election


def test_manual_entry_fully_overrides_parsed_page(spark, build):
    page = "<select id=race><option value=1>Mayor<option value=2>Clerk</select>"
    archive = build(
        election_pages=[
            ("1", "1998 General - 1/2/98", page),
            ("2", "Special - TBD", page),
        ],
        manual_elections=[
            ("1", '{"year": "1999", "races": {"5": "Reeve"}}'),
            ("3", "no entry"),
        ],
    )
    expected = [
        ("1", 1999, None, None, "5", "Reeve"),
        ("2", None, "TBD", "Special", "1", "Mayor"),
        ("2", None, "TBD", "Special", "2", "Clerk"),
        ("3", None, None, None, None, None),
    ]
    assert_same_rows(build_election_catalog(spark, archive), expected)


def test_catalog_includes_every_saved_page_and_manual_entry(spark, archive):
    rows_by_election = group_rows(
        collect_tuples(build_election_catalog(spark, archive)), lambda row: row[0]
    )
    source_rows = read(archive, "election_pages") + read(archive, "manual_elections")
    assert rows_by_election.keys() == {row["election_key"] for row in source_rows}
    assert all(
        len({row[4] for row in rows}) == len(rows) for rows in rows_by_election.values()
    )


def test_catalog_patching_is_idempotent(spark, build, out):
    entry = {
        "year": 2019,
        "date": None,
        "label": None,
        "races": {"1": "Alderperson 1st Ward", "10": "Stale"},
    }
    patches = [(1, "7", "drop", "10", None), (2, "7", "set", "9", "Mayor")]
    archive = build(
        election_catalog=[("7", json.dumps(entry))],
        catalog_patches=[*patches, (3, "7", "rotate", None, "Alderperson")],
    )
    patched_df = patch_election_catalog(spark, archive, out)
    assert read_published_catalog(spark, out) == {
        "7": {**entry, "races": {"1": "1st Ward Alderperson", "9": "Mayor"}}
    }
    repatched_df = apply_patches(
        Archive(spark, out).elections(), Archive(spark, archive).patches()
    )
    assert_same_rows(flatten(repatched_df), patched_df)
