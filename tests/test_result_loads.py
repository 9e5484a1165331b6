"""Tests for result loads: written output, quarantined records and failure recovery."""

from pathlib import Path

import pytest
from tallyward.operators.ingest.contest_files import RECORDS_PER_BLOCK
from tallyward.operators.ingest.delivery import Delivery
from tallyward.operators.ingest.keying import add_precinct_keys, assemble_keyed_files
from tallyward.plans import (
    catalog,
    deliveries,
    deliveries_sql,
    result_loads,
    result_loads_sql,
)
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tallyward.sources.tables import Table, ValidationError
from tests.support.archives import (
    assert_same_rows,
    make_timestamp,
    query,
    read,
    collect_tuples,
)
from tests.support.results import result_rows

CATALOG = [
    (str(key), f'{{"year": {2019 + key}, "date": "3/4/20", "races": {{"1": "Levy"}}}}')
    for key in (1, 2, 3)
]
LEVY_CSV = "ward,precinct,total,Yes,Yes Percent,No,No Percent,precinct_id\n9,21,25,20,80.0,5,20.0,09021\n"


def files(**contents):
    return [
        (f"output/{name[1:].replace('_', '/')}.csv", make_timestamp(0), text)
        for name, text in contents.items()
    ]


def load_delivery(spark, archive_path):
    archive = Archive(spark, archive_path)
    return Delivery.of(archive.contest_files(), archive.elections()).inspected()


def fail(*_, **__):
    raise OSError("made-up failure")


def test_refresh_unpivots_quarantines_and_publishes_views(spark, build, out):
    turnout_csv = "precinct_id,registered,ballots,turnout\n01001,200,50,25.0\n01002,99999999999,1,1\n1,2,3,4,5\n"
    archive = build(
        election_catalog=CATALOG,
        contest_files=files(e1_1=LEVY_CSV, e1_0=turnout_csv, e1_2="", e9_1=LEVY_CSV),
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(result_loads.load_election_results(spark, archive, out))
        ) == [
            (
                1,
                2020,
                "3/4/20",
                1,
                0,
                None,
                "01001",
                None,
                None,
                0,
                "registered",
                200,
                0.0,
            ),
            (
                2,
                2020,
                "3/4/20",
                1,
                0,
                None,
                "01001",
                None,
                None,
                0,
                "ballots",
                50,
                25.0,
            ),
            (3, 2020, "3/4/20", 1, 0, None, "01002", None, None, 0, "ballots", 1, 1.0),
            (4, 2020, "3/4/20", 1, 1, "Levy", "09021", "9", "21", 25, "Yes", 20, 80.0),
            (5, 2020, "3/4/20", 1, 1, "Levy", "09021", "9", "21", 25, "No", 5, 20.0),
        ]
    database = Database(spark, out)
    assert_same_rows(
        database.table("results_quarantine").read(),
        [
            ("output/1/0.csv", 2, "registered", "overflow"),
            ("output/1/0.csv", 3, None, "wide_record"),
            ("output/1/2.csv", None, None, "empty"),
            ("output/9/1.csv", None, None, "unknown_election"),
        ],
    )
    assert collect_tuples(database.table("file_outcomes").read()) == [(1, 3, 2, 1)]
    assert database.results.progress["counts"] == {
        "elections": 1,
        "contests": 2,
        "records": 5,
    }
    assert collect_tuples(spark.table("election_summary")) == [(2020, "3/4/20", 2, 3)]
    assert collect_tuples(spark.sql("select total_votes from contest_summary")) == [
        (0,),
        (50,),
    ]
    assert spark.table("mapping_data").count() == 5


def test_failed_refresh_preserves_existing_table(spark, build, out, monkeypatch):
    archive = build(election_catalog=CATALOG, contest_files=files(e1_1=LEVY_CSV))
    original_rows = collect_tuples(
        result_loads.load_election_results(spark, archive, out)
    )
    with pytest.raises(ValidationError, match="no loadable row"):
        result_loads.load_election_results(
            spark, build(contest_files=files(e1_1=LEVY_CSV)), out
        )

    corrupt_archive = Path(build(contest_files=files(e1_1=LEVY_CSV)))
    (corrupt_archive / "election_catalog.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="election_catalog"):
        result_loads.load_election_results(spark, str(corrupt_archive), out)

    numbered_rows = Delivery.numbered_rows
    monkeypatch.setattr(
        Delivery, "numbered_rows", lambda *args: numbered_rows(*args).limit(1)
    )
    with pytest.raises(ValidationError, match="Expected 2 rows"):
        result_loads.load_election_results(spark, archive, out)
    assert_same_rows(Database(spark, out).results.read(), original_rows)


def test_ids_are_contiguous_across_file_blocks(spark, build):
    def make_csv_line(index):
        return f"{index:05d},{10**10 if index % 700 == 0 else index},1" + ",wide" * (
            index % 999 == 0
        )

    text = "precinct_id,Yes,No\n" + "\n".join(
        map(make_csv_line, range(2 * RECORDS_PER_BLOCK + 1))
    )
    archive = build(
        election_catalog=CATALOG,
        contest_files=files(e1_10=LEVY_CSV, e1_9=text, e1_1=LEVY_CSV),
    )
    assert_same_rows(
        result_loads.load_election_results(spark, archive),
        query(archive, result_loads_sql.LOAD_ELECTION_RESULTS),
    )


def test_lossy_cell_audit_handles_thousands_of_columns(spark, build):
    columns = ["precinct_id", *(f"Write-in {index}" for index in range(3000))]
    text = "\n".join(
        ",".join(cells) for cells in (columns, ["1"] * 3001, ["1"] * 3000 + ["1.5"])
    )
    archive = build(election_catalog=CATALOG, contest_files=files(e1_1=text))
    audit_df = deliveries.lossy_cell_audit(spark, archive)
    assert collect_tuples(audit_df) == [
        ("output/1/1.csv", 2, "Write-in 2999", "1.5", "altered")
    ]


@pytest.fixture
def recount(build):
    existing_rows = result_rows(
        (1, 1, "09021", "Yes", 1), (1, 1, "09021", "Yes", 2), (1, 1, None, "Yes", 3)
    )
    existing_rows += [(8, *result_rows((7, 1, "01001", "No", 4), year=1999)[0][1:])]
    missing_key_csv = LEVY_CSV + "9,22,1,1,100,0,0,\n"
    return build(
        election_catalog=CATALOG,
        election_results=existing_rows,
        contest_files=files(e1_1=missing_key_csv, e2_1=LEVY_CSV),
    )


def test_append_is_idempotent_and_does_not_rewrite_existing_data(spark, recount, out):
    table = Database(spark, out).results
    table.seed(Archive(spark, recount).results)
    for _ in range(2):
        appended_df = result_loads.append_new_contests(spark, recount, out)
        assert sorted(row[0] for row in collect_tuples(appended_df)) == [
            1,
            2,
            3,
            8,
            9,
            10,
        ]
    assert set(table.version.folders) < set(
        Database(spark, out).results.version.folders
    )


def test_upsert_atomically_rewrites_only_affected_year_partitions(
    spark, recount, out, monkeypatch
):
    table = Database(spark, out).results
    table.seed(Archive(spark, recount).results)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Database, "save", fail)
        result_loads.upsert_delivered_results(spark, recount, out)
    assert Database(spark, out).results.version == table.version

    first_run, second_run = (
        sorted(
            collect_tuples(result_loads.upsert_delivered_results(spark, recount, out))
        )
        for _ in range(2)
    )
    assert {row[0]: row[-1] for row in first_run} == {
        1: "updated",
        3: "kept",
        8: "kept",
        **dict.fromkeys([9, 10, 11], "inserted"),
    }
    assert [row[:-1] for row in second_run] == [row[:-1] for row in first_run]
    database = Database(spark, out)
    assert database.results.folders_outside([2020, 2021]) == table.folders_outside(
        [2020]
    )
    assert [
        row.reason for row in database.table("results_quarantine").read().collect()
    ] == ["keyless"] * 2


def test_repair_creates_database_and_refuses_to_overwrite_other_results(
    spark, recount, build, out
):
    for _ in range(2):
        result_loads.repair_stored_results(spark, recount, out)
        assert sorted(
            row[0] for row in collect_tuples(Archive(spark, out).results())
        ) == [2, 3, 8]
    with pytest.raises(FileExistsError, match="other results"):
        result_loads.repair_stored_results(spark, build(), out)


def test_unsafe_paths_do_not_abort_keying(spark, build, out):
    unsafe_paths = ["../1.csv", "/1.csv", "a\0.csv", f"output/{'1' * 300}.csv"]
    raw_files = [
        (path, "ward,precinct\n1,2\n") for path in [*unsafe_paths, "output/1/1.csv"]
    ]
    assert (
        result_loads.key_contest_files(
            spark, build(raw_contest_files=raw_files), out
        ).count()
        == 5
    )
    failures_df = Database(spark, out).table("keying_failures").read()
    assert_same_rows(failures_df, [(path, "unsafe_path") for path in unsafe_paths])


def test_keyed_files_are_written_under_a_new_root(spark, build, out):
    raw_csv = "id,ward,precinct,David\nx,1,2,3\n"
    archive = build(
        raw_contest_files=[
            ("output/1/1.csv", raw_csv),
            ("output/1/2.csv", "id\n"),
            ("../escape.csv", raw_csv),
        ]
    )
    result_loads.key_contest_files(spark, archive, out)
    database = Database(spark, out)
    written_files = {path: path.read_text() for path in Path(out).rglob("*.csv")}
    assert written_files == {
        Path(
            database.edition("keyed_files"), "output/1/1.csv"
        ): "ward,precinct,David,precinct_id\n1,2,3,01002\n"
    }
    assert_same_rows(
        database.table("keying_failures").read(),
        [("output/1/2.csv", "no_key_columns"), ("../escape.csv", "unsafe_path")],
    )
    drop_any_id_df = assemble_keyed_files(
        add_precinct_keys(Archive(spark, archive).raw_contest_files(), drop_any_id=True)
    )
    assert (
        drop_any_id_df.filter("status = 'keyed'").first().keyed_text
        == "ward,precinct,precinct_id\n1,2,01002\n"
    )


def test_wide_file_drops_only_invalid_records_and_cells(spark, build):
    # The overflowing counts and extra cells are synthetic test data.
    option_names = [f"Name {n}" for n in range(400)]
    lines = [",".join(["precinct_id", "total", *option_names])]
    for record_index in range(30):
        counts = [
            "9" * 10 if (record_index + n) % 7 == 0 else str(n)
            for n in range(len(option_names) + 1)
        ]
        lines.append(
            ",".join([f"01{record_index:03d}", *counts])
            + ",surplus" * (record_index % 3 == 1)
        )
    contest_files = [("output/1/1.csv", make_timestamp(0), "\n".join(lines))]
    archive = build(election_catalog=CATALOG, contest_files=contest_files)
    for job, sql in [
        (result_loads.load_election_results, result_loads_sql.LOAD_ELECTION_RESULTS),
        (deliveries.delivery_quarantine, deliveries_sql.DELIVERY_QUARANTINE),
        (deliveries.lossy_cell_audit, deliveries_sql.LOSSY_CELL_AUDIT),
    ]:
        assert_same_rows(job(spark, archive), query(archive, sql))


def test_long_files_are_keyed_per_block_and_validated_per_file(spark, build):
    records = [
        f"{n},{n // 900},{n % 900 or ''},7" for n in range(2 * RECORDS_PER_BLOCK + 1)
    ]
    lines_by_file = {
        "named": ["ID,Ward,Precinct,Yes", *records, '9,1,2,"1,204"', "9,1"],
        "unnamed": ["ward,precinct,Yes", *records],
        "bad_at_the_end": ["id,ward,precinct,Yes", *records, "0,Total,,9"],
        "wide_in_one_block": [
            "id,ward,precinct,Yes",
            *records[:RECORDS_PER_BLOCK],
            "1,2,3,4,5",
        ],
        "narrow_in_one_block": [
            "ward,precinct,Yes",
            *records[:RECORDS_PER_BLOCK],
            "1,2,3",
        ],
        "no_keys": ["a,b,c,d", *records],
    }
    archive = build(
        raw_contest_files=[
            (name, "\n".join(lines)) for name, lines in lines_by_file.items()
        ]
    )
    keyed_df = result_loads.key_contest_files(spark, archive)
    assert_same_rows(keyed_df, query(archive, result_loads_sql.KEY_CONTEST_FILES))
    report_df = deliveries.raw_file_key_report(spark, archive)
    assert_same_rows(report_df, query(archive, deliveries_sql.RAW_FILE_KEY_REPORT))
    assert_same_rows(
        report_df.select("file_path", "keyless_records"), [("named", 6), ("unnamed", 5)]
    )
