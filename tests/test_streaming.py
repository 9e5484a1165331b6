"""Tests that streaming jobs produce the same results regardless of arrival order or failure point."""

import json
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyward import schemas
from tallyward.operators.analysis import reports
from tallyward.operators.common.groups import HOT_ROWS_SETTING
from tallyward.plans import live, live_sql
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tallyward.streaming import election_night
from tallyward.streaming.live_table import (
    COMPACTION_THRESHOLD,
    LiveTable,
    upsert_by,
    sum_by,
)
from tests.support.archives import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    query,
    read,
    collect_tuples,
    write_files,
)
from tests.support.jobs import read_logged_events, logging_events, run_selected

JOBS = {
    "stream_latest_reports": election_night.LatestReports,
    "stream_live_totals": election_night.LiveTotals,
    "stream_live_map": election_night.LiveMap,
    "stream_lead_changes": election_night.LeadChanges,
    "stream_report_corrections": election_night.Corrections,
    "stream_reporting_windows": election_night.ReportingWindows,
    "stream_overvote_alerts": election_night.OvervoteAlerts,
}


def fail(*_):
    raise OSError("made-up failure")


@pytest.fixture(scope="module")
def after_a_rough_night(request, spark, archive, tmp_path_factory):
    """Run each job on out-of-order, duplicated reports, failing just before one commit and just after another."""
    lines = [
        json.dumps(row, default=lambda timestamp: timestamp.isoformat())
        for row in read(archive, "precinct_reports")
    ]
    random.Random(4).shuffle(lines)
    root = tmp_path_factory.mktemp("night")
    static_archive = Archive(spark, archive)

    def run_job(name):
        def create_job():
            static_inputs = (
                (static_archive.elections(), static_archive.boundaries())
                if name == "stream_live_map"
                else ()
            )
            return JOBS[name](Database(spark, root / name / "database"), *static_inputs)

        def process_available(job):
            return job.catch_up(Archive(spark, root / name).arriving_reports(job.inbox))

        write_files(root / name, {"precinct_reports/first.json": "\n".join(lines[::2])})
        job = create_job()
        job.log.commit = fail
        with pytest.raises(StreamingQueryException, match="made-up"):
            process_available(job)

        write_files(
            root / name,
            {"precinct_reports/second.json": "\n".join(lines[1::2] + lines[::7])},
        )
        job = create_job()
        original_commit = job.log.commit
        job.log.commit = lambda batch: (
            original_commit(batch),
            batch.batch_id == 1 and fail(),
        )
        with pytest.raises(StreamingQueryException, match="made-up"):
            process_available(job)

        job = create_job()
        return job, process_available(job).toArrow()

    return run_selected(request, spark, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_arrival_order_redelivery_and_failures(
    archive, after_a_rough_night, name
):
    _, rows = after_a_rough_night[name].result()
    assert_same_rows(rows, query(archive, getattr(live_sql, name.upper())))


@pytest.mark.parametrize("name", ["stream_latest_reports"])
def test_reports_missing_precinct_id_or_timestamp_are_quarantined(
    archive, after_a_rough_night, name
):
    job, _ = after_a_rough_night[name].result()
    invalid_reports_sql = """
        select distinct report_id, if(precinct_id is null, 'no_precinct_id', 'no_reported_at')
        from precinct_reports where precinct_id is null or reported_at is null"""
    assert_same_rows(
        job.quarantine.read().select("report_id", "reason").distinct(),
        query(archive, invalid_reports_sql),
    )


HISTORY_JOBS = [name for name, job in JOBS.items() if hasattr(job, "revise")]
NUM_BATCHES = 20


@pytest.fixture(scope="module")
def with_crowded_precincts(request, spark, archive):
    spark.conf.set(HOT_ROWS_SETTING, "4")
    try:
        return run_selected(
            request, spark, lambda name: getattr(live, name)(spark, archive).toArrow()
        )
    finally:
        spark.conf.unset(HOT_ROWS_SETTING)


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_results_are_unchanged_when_precincts_exceed_state_store_limit(
    archive, with_crowded_precincts, name
):
    assert_same_rows(
        with_crowded_precincts[name].result(),
        query(archive, getattr(live_sql, name.upper())),
    )


@pytest.fixture(scope="module")
def rows_read(request, spark, tmp_path_factory):
    """Return the number of rows each job reads per micro-batch.

    Batches are equal in size and share no contests or precincts.
    """
    root = tmp_path_factory.mktemp("batches")
    (root / "inbox").mkdir()
    for batch in range(NUM_BATCHES):
        rows = [
            (
                50 * batch + n,
                9,
                batch,
                f"{batch}-{n}",
                *[make_timestamp(n)] * 2,
                [("A", n)],
            )
            for n in range(50)
        ]
        pq.write_table(
            make_arrow_table("precinct_reports", rows),
            root / "inbox" / f"{batch:02d}.parquet",
        )
        os.utime(root / "inbox" / f"{batch:02d}.parquet", (2e9 + batch,) * 2)

    def run_job(name):
        reader = spark.readStream.schema(schemas.PRECINCT_REPORTS_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        stream_df = reader.parquet(f"{root}/inbox")
        (streaming_query,) = JOBS[name](Database(spark, root / name)).start(
            stream_df, availableNow=True
        )
        streaming_query.awaitTermination()
        return streaming_query.id

    with logging_events(spark, root):
        query_ids = run_selected(request, spark, run_job)
    batch_by_stage, read_counts = {}, Counter()
    for job in read_logged_events(root, "JobStart"):
        batch = tuple(
            map(
                job["Properties"].get,
                ["sql.streaming.queryId", "streaming.sql.batchId"],
            )
        )
        batch_by_stage.update(dict.fromkeys(job["Stage IDs"], batch))
    for task in read_logged_events(root, "TaskEnd"):
        read_counts[batch_by_stage[task["Stage ID"]]] += task["Task Metrics"][
            "Input Metrics"
        ]["Records Read"]
    return {
        name: [
            read_counts[query_ids[name].result(), str(batch)]
            for batch in range(NUM_BATCHES)
        ]
        for name in query_ids
    }


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_batch_does_not_read_unrelated_history(rows_read, name):
    # Exclude the batch that also compacts the job's tables.
    read_counts = [
        count
        for batch_number, count in enumerate(rows_read[name], 1)
        if batch_number != COMPACTION_THRESHOLD
    ]
    assert read_counts[0] >= 50 and len(set(read_counts)) == 1


def test_large_report_sums_votes_for_duplicate_option_names(spark, build):
    votes = [(f"Write-in {n % 2000}", n) for n in range(5000)] + [
        (None, 1),
        ("Uncounted", None),
        None,
    ]
    archive = build(
        precinct_reports=[
            (1, 9, 1, "01001", make_timestamp(0), make_timestamp(1), votes)
        ]
    )
    valid_df = reports.get_valid_reports(Archive(spark, archive).reports())
    expected = [
        (f"Write-in {index}", sum(range(index, 5000, 2000))) for index in range(2000)
    ]
    assert_same_rows(valid_df.selectExpr("inline(counts)"), expected)
    assert reports.find_precinct_leaders(valid_df).first().leader == "Write-in 999"


def test_file_stream_loads_each_file_once_regardless_of_age(spark, tmp_path, out):
    initial_files = {
        "election_catalog.json": '{"7": {}}',
        "contest_files/output/7/1.csv": "precinct_id,Yes\n01001,4\n",
    }
    archive_path = write_files(tmp_path / "archive", initial_files)
    assert live.stream_contest_files(spark, archive_path, out).count() == 1

    late_files = {
        "output/7/1.old.csv": "No,precinct_id\n5,01001\n6,01002,wide\n",
        "output/8/1.csv": "x\n1\n",
    }
    write_files(Path(archive_path, "contest_files"), late_files)
    os.utime(Path(archive_path, "contest_files/output/7/1.old.csv"), (1e9, 1e9))
    for _ in range(2):
        results_df = live.stream_contest_files(spark, archive_path, out).select(
            "file_path", "option_name", "option_votes"
        )
        assert_same_rows(
            results_df, [("output/7/1.csv", "Yes", 4), ("output/7/1.old.csv", "No", 5)]
        )
    quarantine_df = (
        Database(spark, out)
        .table("file_ingest/quarantine")
        .read()
        .select("file_path", "reason")
    )
    assert dict(collect_tuples(quarantine_df)) == {
        "output/7/1.old.csv": "wide_record",
        "output/8/1.csv": "unknown_election",
    }


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(upsert_by(["key"]), [(0, 4), (1, 3)]), (sum_by(["key"]), [(0, 6), (1, 4)])],
    ids=["replaced", "summed"],
)
def test_live_table_skips_replayed_batches_and_compacts(spark, out, merge, expected):
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table = Database(spark, out).table("live")
        live_table = LiveTable(
            table, "key bigint, amount bigint", merge, compact_after=2
        )
        live_table.apply(
            spark.sql(f"select {batch_id % 2}L as key, {batch_id}L as amount"), batch_id
        )
    assert_same_rows(live_table.read(), expected)
    assert len(table.version.folders) <= 2


def test_incremental_compaction_does_not_rewrite_older_data(spark, out):
    table = Database(spark, out).table("job/live")
    live_table = LiveTable(table, "id bigint", compact_after=3)
    folders_by_batch = []
    for batch_id in range(9):
        live_table.apply(spark.range(batch_id, batch_id + 1), batch_id)
        folders_by_batch.append(table.version.folders)
    assert (
        list(map(len, folders_by_batch)) == [1, 2, 1, 2, 3, 2, 3, 4, 1]
        and folders_by_batch[2][0] == folders_by_batch[7][0]
    )
    assert_same_rows(live_table.read(), [(row_id,) for row_id in range(9)])
    assert len(Database(spark, out).unused_folders()) == 9 + 3
