"""Edge-case rows that exercise every rule. All names, counts and malformed texts are synthetic."""

import csv
import io
import json
import random
from itertools import count, product

from tests.support.archives import make_timestamp
from tests.support.geometry import box, feature, layer, wkt

PRECINCTS = {
    f"9{column}00{row + 1}": (10 + column / 8, 40 + row / 8)
    for column, row in product(range(6), repeat=2)
}
NAMES = [
    'Ann "Nan" Lee',
    "ANN  LEE",
    "Ann B. Lee",
    "Anne Lee",
    "Anna Lea",
    "Anna Lee",
    "Bo, Jr.",
    "Émile Ó",
    "𝒵oe Ó",
    "ﬀ x",
    "",
]
CELLS = ["0", "7", "007", "120", "", "n/a", "1,204", "45.6%", " 3", "-5", ".5", "12."]
CELLS += [str(2**31 - 1), str(2**31)]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "election_catalog": _build_catalog(),
        "catalog_patches": _build_patches(),
        "contest_files": _build_contest_files(rng),
        "raw_contest_files": _build_raw_files(),
        "election_results": _results(rng),
        "boundary_layers": _build_layers(),
        "precinct_geometries": _build_boundaries(),
        "turnout_sheet": _build_turnout_sheet(),
        "precinct_reports": _build_reports(rng),
    }


def _build_catalog():
    races = {
        "1": "Mayor",
        "2": "Alderperson 1st Ward",
        "3": "Levy",
        "007": "Padded",
        "x": 'Odd "key"',
        "4": "Alder",
    }
    entries = {
        "801": {
            "year": 2012,
            "date": "2/29/12",
            "label": "2012 Primary - Green - Primary - 2",
            "races": races,
        },
        "802": {
            "year": "2012",
            "date": "02/29/2012",
            "label": "2012 Primary - ",
            "races": races,
        },
        "803": {
            "year": 2016.0,
            "date": "2/30/2016",
            "label": "2016 Primary - Blue",
            "races": {},
        },
        "804": {"year": 2023, "date": "3/7/23\n", "races": ["no", "map"]},
        "0805": {
            "year": "1234567890",
            "label": None,
            "races": {"1": "Padded election"},
        },
        "1234567890123456789": {"year": 1999},
    }
    malformed_entries = [
        ("806", "[1]"),
        ("807", '{"year": 2001, "races": {"1": "Cut'),
        ("808", '{"year": 2002} x'),
        ("809", ""),
    ]
    return [
        (key, json.dumps(entry)) for key, entry in entries.items()
    ] + malformed_entries


def _build_patches():
    patches = [
        ("801", "rotate", None, "Alderperson"),
        ("801", "rotate", None, "Alder"),
        ("802", "rotate", None, "Alder"),
        ("802", "rotate", None, "Alderperson"),
        ("802", "set", "9", "Alderperson 2nd Ward"),
        ("801", "set", "1", "Reeve"),
        ("801", "drop", "1", None),
        ("802", "drop", "1", None),
        ("802", "set", "1", "Reeve"),
        ("802", "set", "1", None),
        ("803", "drop", "5", None),
        ("806", "set", "5", "Only race"),
        ("806", "rotate", None, ""),
        ("0805", "drop", "1", None),
        ("899", "set", "1", "Nowhere"),
        ("801", "DROP", "3", None),
    ]
    return [(900 + i, *patch) for i, patch in enumerate(patches)]


def _to_csv(rows, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def _build_contest_files(rng):
    fixed_columns = [
        "ward",
        "precinct",
        "total",
        "registered",
        "ballots",
        "turnout",
        "Total",
        "XPercent",
    ]
    column_pool = [*fixed_columns, *NAMES, *(f"{name} Percent" for name in NAMES)]
    stems = ["1", "1.old", "01", "2", "3.w1", "3.w2", "007", "7", "50", "51", "x", ""]
    files = []
    for election_dir, stem in product(
        ["801", "0801", "802", "804", "805", "807", "x"], stems
    ):
        header = rng.choices(column_pool, k=rng.randint(1, 12)) + [
            "precinct_id"
        ] * rng.choice([0, 1, 1, 1, 1, 2])
        header += ["turnout", "registered"] * (rng.random() < 0.15)
        rng.shuffle(header)
        rows = [header]
        for _ in range(rng.randint(0, 9)):
            row = [
                rng.choice(
                    ["90001", "90002", "9001", ""] if name == "precinct_id" else CELLS
                )
                for name in header
            ]
            rows.append([*row, "1"][: len(row) + rng.choice([0, 0, 0, 0, -1, 1])])
            if rng.random() < 0.1:
                rows.append([])
        text = _to_csv(
            rows,
            rng.choice(["\n", "\r\n"]),
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        files.append(
            (
                f"output/{election_dir}/{stem}.csv",
                rng.choice(["", "\ufeff", "\n"]) + text,
            )
        )
    valid_csv = "precinct_id,Yes\n90001,4"
    files += [
        ("output/801/60.csv", None),
        ("output/801/61.csv", "\ufeff"),
        ("output/801/62.csv", valid_csv),
    ]
    files += [
        (path, valid_csv)
        for path in (
            "output/801/a/1.csv",
            "output/801/1.CSV",
            "in/output/801/1.csv",
            "output/801/1.csv\n",
        )
    ]
    return [(path, make_timestamp(rng.randint(0, 2)), text) for path, text in files]


def _build_raw_files():
    texts = [
        "id,Edward,WARD,Precinct,David,David Percent\nx,5,001,1234,3,60\ny,5,,2\n",
        'ward,precinct,"Bo, Jr."\r\nw1,90,1,"1,204"\r\nw2,90,2,"a ""b"""\r\n',
        "ward,precinct,Yes\nw1,90,1,5\n90,2,5\n",
        "ID,precinct_id,Ward No.,Precinct,Id,id,PRECINCT_ID,precinct_id\n1,stale,90,3,4,5,6,7\n",
        "id,ward,precinct,Yes\n1,90,1,5\n,Total,,5\n",
        "id,ward,precinct,Yes\n1,1234567890,1,5\n",
        "\ufeffward,precinct\n",
        "id,district,precinct\n1,2,3\n",
        "",
        None,
    ]
    shadowed_file = ("output/801/62.csv", "ward,precinct,Yes\n90,1,999\n")
    return [(f"output/803/{70 + i}.csv", text) for i, text in enumerate(texts)] + [
        shadowed_file
    ]


def _results(rng):
    contests_by_election = {
        (801, 2012, "2/29/12"): {
            1: NAMES[:4],
            2: ["Yes", "NO", " yes "],
            3: ["Alone"],
            4: NAMES[4:],
        },
        (802, 2012, "02/29/2012"): {
            1: NAMES[:2],
            2: ["Yes", "No", "Write-In"],
            3: ["Line\nBreak", "Other"],
        },
        (803, 2012, "4/3/2012"): {
            1: NAMES[:2],
            2: ["Yes", "No"],
            4: [NAMES[4], "Stranger"],
        },
        (804, 2023, "3/7/23"): {1: NAMES[1:4], 2: ["No"], 3: ["Yes", "No"]},
        (810, 2016, "TBD"): {1: NAMES[:3], 2: ["Yes", "No"]},
        (811, None, None): {1: NAMES[:2]},
    }
    rows, result_ids = [], count(10**6, 3)

    def maybe_corrupt(value, *anomalies):
        return rng.choice(anomalies) if rng.random() < 0.03 else value

    for (election_id, year, date), contests in contests_by_election.items():
        for contest_id, options in {0: ["registered", "ballots"], **contests}.items():
            for precinct_id in [*PRECINCTS, "9001", "09001", "", None, None]:
                votes = [
                    rng.randint(0, 6) * maybe_corrupt(1, 0, 40, -1)
                    + 20 * (name == "registered")
                    for name in options
                ]
                for name, option_votes in zip(options, votes):
                    percent = maybe_corrupt(
                        round(100 * option_votes / (sum(votes) or 1), 2),
                        0.0,
                        2.675,
                        float("nan"),
                    )
                    ward = maybe_corrupt((precinct_id or "90")[:2], None, "9", 'a"b')
                    precinct_fields = (precinct_id, ward, maybe_corrupt("1", None))
                    election_fields = (
                        maybe_corrupt(year, None),
                        maybe_corrupt(date, None, "1/5/12"),
                        election_id,
                        contest_id,
                    )
                    contest_name = maybe_corrupt(f"Race {contest_id}", None, "A race")
                    for _ in range(
                        rng.choice([0, 1, 1, 1])
                        if contest_id == 0
                        else maybe_corrupt(1, 0, 2, 3)
                    ):
                        total = maybe_corrupt(sum(votes), 0)
                        rows.append(
                            (
                                next(result_ids),
                                *election_fields,
                                contest_name,
                                *precinct_fields,
                                total,
                                name,
                                option_votes,
                                percent,
                            )
                        )
    return rows


def _build_boundaries():
    side = 1 / 8
    rows = [
        (precinct_id, 2010, 2013, wkt([box(x, y, side, side)]))
        for precinct_id, (x, y) in PRECINCTS.items()
    ]
    rows += [
        (precinct_id, 2014, 2021, wkt([box(x + side / 32, y, side, side)[::-1]]))
        for precinct_id, (x, y) in PRECINCTS.items()
    ]
    for precinct_id, (x, y) in PRECINCTS.items():
        sheared_ring = [(px + (py - 40) / 4, py) for px, py in box(x, y, side, side)]
        rows.append(
            (precinct_id, 2022, None, wkt([sheared_ring[:2] + sheared_ring[1:]]))
        )
    polygon_with_hole = [box(20, 20, 0.75, 0.75), box(20.25, 20.25, 0.25, 0.25)]
    inner_polygon = [box(20.25, 20.25, 0.25, 0.25)]
    rows += [
        ("90001", 2010, None, rows[0][3]),
        ("90002", 2014, 2021, None),
        ("90003", 2014, 2011, rows[38][3]),
        ("90004", 2022, None, rows[75][3]),
        *[("00000", 2014, 2021, wkt([box(30, 30, side, side)]))] * 3,
        ("97001", 2010, 2013, wkt(polygon_with_hole)),
        ("98001", 2010, 2013, wkt(inner_polygon, [box(21, 20, side, side)])),
        ("97001", 2014, 2021, wkt(polygon_with_hole)),
        ("97002", 2014, 2021, wkt(inner_polygon)),
        ("97001", 2022, None, wkt([box(20, 20, 0.5, 0.5)])),
        ("97002", 2022, None, wkt([box(20.5, 20.5, 0.5, 0.5)])),
        ("GEN901", 2022, None, wkt([[(5, 5), (5.25, 5.25), (5.5, 5.5), (5, 5)]])),
        ("GEN902", 2022, None, wkt([box(0, 84.9, side, side)])),
    ]
    invalid_wkts = [
        "",
        "POLYGON EMPTY",
        "POINT (1 2)",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) x",
    ]
    rows += [(f"9900{i}", 2022, None, text) for i, text in enumerate(invalid_wkts)]
    return [(5000 + 2 * i, *row) for i, row in enumerate(rows)]


def _build_layers():
    def make_features(id_field, *ids):
        return [
            feature({id_field: value, "note": 'a "b": 1.50'}, box(i, 50))
            for i, value in enumerate(ids)
        ]

    edge_case_geometries = [
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "polygon", "coordinates": [box(0, 0)]},
        {"coordinates": [box(0, 0)]},
        {"type": "Polygon"},
        {"type": "Polygon", "coordinates": []},
        {"type": "MultiPolygon", "coordinates": [box(0, 0)]},
        {"type": "MultiPolygon", "coordinates": [[box(0, 0)], []]},
        {"type": "Polygon", "coordinates": [box(2, 0)[:-1]]},
        {"type": "Polygon", "coordinates": [[(x, y, 0) for x, y in box(0, 0)]]},
        {"type": "Polygon", "coordinates": [[(0, 0), (1, None), (1, 1), (0, 0)]]},
        {"type": "Polygon", "coordinates": [box(28, -160)]},
        {"type": "Polygon", "coordinates": [[(4, 0), (6, 2), (6, 0), (4, 1), (4, 0)]]},
        {
            "type": "Polygon",
            "coordinates": [
                [(7.1, 0.1), (7.5, 0.5), (7.5, 2), (7.3, 0.3), (7.1, 2), (7.1, 0.1)]
            ],
        },
        "square",
    ]
    texts = [
        layer(*make_features("PRECINCT_ID", 9001, "9002", "0000", "90003")),
        layer(*make_features("ID", "8001", "80002", "80003")),
        layer(*make_features("precinct", "7001", "700")),
        layer(
            *make_features(
                "precinct_id", "", 0, "GEN002", None, "00000", " 1", "09001", "", "é𝒵"
            ),
            feature({"ID": "1"}, box(0, 9)),
        ),
        layer(
            feature({"ward": 6, "precinct": "1234"}, box(0, 7)),
            feature({"ward": ""}, box(1, 7)),
            feature(None, box(2, 7)),
        ),
        layer(*make_features("PRECINCT", *"aabbccddeeffgg", None, None, "g")),
        layer(
            *(
                {"properties": {"ID": f"S{i}"}, "geometry": geometry}
                for i, geometry in enumerate(edge_case_geometries)
            )
        ),
        layer(*make_features("name", "No id"), feature({})),
        layer(),
        '{"type": "FeatureCollection", "features": {"not": "a list"}}',
        layer(*make_features("ID", "1"))[:-1],
        "[" + layer(*make_features("ID", "1")) + "]",
        None,
    ]
    return [
        (f"odd/{i:02d}.geojson", 2022 if i < 6 else 1990 + i, None, text)
        for i, text in enumerate(texts)
    ]


def _build_turnout_sheet():
    geometries = [
        wkt([box(x, y, 0.1, 0.1)]) for x, y in [(10.01, 40.01), (20.3, 20.3), (30, 30)]
    ]
    collinear_ring = [(5, 5), (6, 6), (7, 7), (5, 5)]
    geometries += [
        geometries[0],
        wkt([box(60, 60)]),
        wkt([collinear_ring]),
        "POINT (1 2)",
        None,
    ]
    return [
        ("90-1", label, "90", "1", "10", "5", "50", "1", "1", geometry_wkt)
        for geometry_wkt in geometries
        for label in ("90001", None)
    ]


def _build_reports(rng):
    rows = []
    for report_id in rng.sample(range(10**6, 10**6 + 400), 400):
        option_names = rng.choices(
            ["Yes", "No", "YES", "ballots", "registered", None], k=rng.randint(0, 4)
        )
        votes = [
            rng.choice([(name, rng.randint(0, 4))] * 8 + [(name, None), None])
            for name in option_names
        ]
        reported_seconds = rng.choice(
            [0, 1, 300, 600, 600.000001, 899.999999, 900, 1500, 1800, 5000, 90000]
        )
        precinct_id = rng.choice([*list(PRECINCTS)[:5], "nowhere", None])
        timestamps = (
            rng.choice([make_timestamp(reported_seconds)] * 15 + [None]),
            make_timestamp(
                reported_seconds + rng.choice([-0.5, 5, 600, 600.5, 300000])
            ),
        )
        row = (
            report_id,
            rng.choice([801, 804, 899]),
            rng.randint(1, 2),
            precinct_id,
            *timestamps,
            rng.choice([votes] * 9 + [None]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
