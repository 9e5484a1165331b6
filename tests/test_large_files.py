"""Test that files split across tasks are validated as whole files. All data, valid or not, is synthetic."""

import json
from pathlib import Path

import pytest

from tallyward.jobs import find_jobs
from tallyward.sources import loose_files
from tallyward.sources.archive import Archive
from tests.support.archives import (
    assert_same_rows,
    make_timestamp,
    collect_tuples,
    write_archive,
    write_files,
)
from tests.support.geometry import box, feature
from tests.support.jobs import run_selected

JOBS = find_jobs()
RECORDS = [f"{index:05d},{index},7" for index in range(60)]
RAW_RECORDS = [f"x{index},{index // 9},{index},5" for index in range(60)]

CONTEST_FILES = {
    "output/7/1.50% +.csv": "\ufeff\r\n"
    + "\r\n\r\n".join(['precinct_id,"Bo, Jr.",Émile', *RECORDS]),
    "output/7/2.csv": "\n".join(
        ["precinct_id,Yes,No", *RECORDS, "1,2,3,4", "2,99999999999,n/a", *RECORDS]
    ),
    "output/7/3.csv": "",
    "output/7/4.csv": "\n" * 300,
    "output/7/5.csv": "\n" * 200 + "precinct_id,Yes" + "\n" * 200,
    "output/7/6.csv": "\n" * 200
    + f"precinct_id,{'Long' * 80}"
    + "\n" * 200
    + "\ufeff1,2\n" * 40,
}
RAW_FILES = {
    "output/7/11.csv": "\n".join(["ward,precinct,Yes", *RAW_RECORDS]),
    "output/7/12.csv": "\n".join(["id,ward,precinct,Yes", *RAW_RECORDS, ",Total,,300"]),
    "output/7/13.csv": "\n".join(
        ["id,ward,precinct,Yes", *(f"{'x' * 70},1,{n},5" for n in range(8))]
    ),
}


def lines(*feature_properties):
    return [
        json.dumps(feature(properties, box(x, 0)))
        for x, properties in enumerate(feature_properties)
    ]


LAYERS = {
    "mostly short.geojsonl": lines(
        *({"ID": key} for key in [*range(1001, 1008), 10001, 10002, 10003, 1001])
    ),
    "mostly long.geojsonl": lines(
        *({"ID": key} for key in [2001, 2002, *range(20001, 20004), 0])
    ),
    "one word.geojsonl": lines({"ID": 3001}, {"ID": 3002}, {"ID": "park"}, {"ID": ""}),
    "late.geojsonl": lines(
        {"ID": 1}, {"ID": 2, "ward": 4}, {"precinct": 5}, {"ward": 4, "precinct": 6}
    ),
    "no field.geojsonl": lines({"a": 1}, {"b": 2}),
    "cut off.geojsonl": [*lines({"ID": 1}, {"ID": 2}), '{"properties'],
    "empty.geojsonl": [],
}
FILE_READING_JOBS = """
    classify_contest_files contest_header_inventory lossy_cell_audit delivery_quarantine catalog_delivery_gaps
    raw_file_key_report key_contest_files load_election_results stream_contest_files build_election_database
    profile_boundary_layers audit_boundary_keys boundary_id_lengths duplicate_boundary_ids
    top_duplicate_features load_precinct_boundaries standardize_boundary_layers""".split()


@pytest.fixture(scope="module")
def loose(tmp_path_factory):
    """Unpacked archive whose files are read in 100-byte splits."""
    vintage_lines = [
        "file_path,valid_from_year,valid_to_year",
        *(f"{path},2022," for path in LAYERS),
    ]
    files = {
        "election_catalog.json": '{"7": {"year": 2022}}',
        **{f"contest_files/{path}": text for path, text in CONTEST_FILES.items()},
        **{f"raw_contest_files/{path}": text for path, text in RAW_FILES.items()},
        **{
            f"boundary_layers/{path}": "\n\n".join(features)
            for path, features in LAYERS.items()
        },
        "boundary_layers/vintages.csv": "\n".join(vintage_lines),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loose_files, "PART_BYTES", 100)
        yield write_files(tmp_path_factory.mktemp("loose"), files)


@pytest.fixture(scope="module")
def both_ways(request, spark, loose, tmp_path_factory):
    packed_dir = write_archive(
        tmp_path_factory.mktemp("packed"),
        None,
        election_catalog=[("7", '{"year": 2022}')],
        contest_files=[
            (path, make_timestamp(0), text) for path, text in CONTEST_FILES.items()
        ],
        raw_contest_files=RAW_FILES.items(),
        boundary_layers=[
            (
                path,
                2022,
                None,
                f'{{"type": "FeatureCollection", "features": [{",".join(features)}]}}',
            )
            for path, features in LAYERS.items()
        ],
    )
    Path(loose, "election_results.parquet").write_bytes(
        Path(packed_dir, "election_results.parquet").read_bytes()
    )
    return run_selected(
        request,
        spark,
        lambda name: [
            collect_tuples(JOBS[name](spark, root)) for root in (loose, packed_dir)
        ],
    )


@pytest.mark.parametrize("name", FILE_READING_JOBS)
def test_split_reads_match_whole_file_reads(both_ways, name):
    split_rows, whole_file_rows = both_ways[name].result()
    assert whole_file_rows
    assert_same_rows(split_rows, whole_file_rows)


@pytest.mark.parametrize("name", ["key_contest_files"])
def test_total_row_in_last_split_fails_whole_file(both_ways, name):
    split_rows, _ = both_ways[name].result()
    assert [status for _, status, _ in sorted(split_rows)] == [
        "keyed",
        "bad_record",
        "keyed",
    ]


def test_splits_preserve_source_file_path(spark, loose):
    split_counts = dict(
        Archive(spark, loose).contest_files().groupBy("file_path").count().collect()
    )
    assert (
        split_counts.keys() == CONTEST_FILES.keys()
        and split_counts["output/7/2.csv"] > 10
    )
