"""Streaming jobs that process all available input and then stop.

When rerun with the same `out_dir`, a job resumes from its checkpoint and reads only new data. To run a job
continuously, call `start` on its class in `tallyward.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tallyward.streaming import election_night
from tallyward.streaming.file_ingest import FileIngest


def stream_contest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming contest file to a results table exactly once.

    Files are reshaped and quarantined as in `load_election_results`, regardless of how late they arrive. Each
    row has a file_path and record_no instead of a result_id.
    """
    archive = Archive(spark, data_dir)
    job = FileIngest(Database(spark, out_dir), archive.elections())
    return job.catch_up(archive.arriving_contest_files(job.inbox))


def stream_latest_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each precinct's current counts on election night.

    A precinct's latest report by event time replaces all of its earlier counts in that contest. Reports
    missing a precinct or timestamp are quarantined. Returns one row per contest, precinct and option.
    """
    job = election_night.LatestReports(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))


def stream_live_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain live vote totals from each precinct's latest report.

    Returns one row per contest and option, with its votes, its vote share, whether it is the sole leader, and
    the number of precincts reporting in the contest.
    """
    job = election_night.LiveTotals(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))


def stream_live_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a winner map of each precinct's current leader, with contest name and boundary.

    A tied precinct has no leader. A precinct with no boundary for the election year is retained with a null
    geometry id. Elections missing from the catalog are excluded.
    """
    archive = Archive(spark, data_dir)
    job = election_night.LiveMap(
        Database(spark, out_dir), archive.elections(), archive.boundaries()
    )
    return job.catch_up(archive.arriving_reports(job.inbox))


def stream_lead_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a timeline of lead changes per contest, in 15-minute windows.

    The leader is evaluated at the end of each window that has reports for the contest, and a tie means no
    leader. A late report causes the timeline to be recomputed from its event time onward.
    """
    job = election_night.LeadChanges(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))


def stream_report_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a precinct's count is lower than in its previous report.

    Counts are cumulative, so a decrease indicates a correction that needs review. Reports are ordered by
    event time, and alerts invalidated by a late report are retracted.
    """
    job = election_night.Corrections(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))


def stream_reporting_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count reports, precincts and late arrivals per election and 15-minute window.

    Use this to detect stalled reporting. Each report is counted once, in its event-time window, and is late
    if it took over ten minutes to arrive.
    """
    job = election_night.ReportingWindows(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))


def stream_overvote_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a precinct reports more votes in a contest than ballots cast.

    Each vote report is joined to the turnout reports that its precinct sent within ten minutes of it. Each
    pair with more votes than ballots produces one alert as soon as both reports have arrived.
    """
    job = election_night.OvervoteAlerts(Database(spark, out_dir))
    return job.catch_up(Archive(spark, data_dir).arriving_reports(job.inbox))
