"""Pre-load data quality checks for delivered contest files."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.ingest import contest_files, keying, reshape, upkeep
from tallyward.sources.archive import Archive


def classify_contest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file as a contest or turnout file, or report why it cannot be loaded.

    Returns one row per file. Only `contest` and `turnout` files are loadable. The other statuses, in
    evaluation order, are ignored (not a CSV file in an election directory), unknown_election, bad_name,
    empty, no_precinct_id and no_options.
    """
    archive = Archive(spark, data_dir)
    classified = contest_files.classify_files(
        archive.contest_files(), archive.elections()
    )
    return classified.select("file_path", "status", "record_count", "option_count")


def file_outcomes_by_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the found, loadable and failed files per election.

    Only catalogued elections are listed. A file whose name is not a valid contest id counts as found, but not
    as succeeded or failed.
    """
    archive = Archive(spark, data_dir)
    classified = contest_files.classify_files(
        archive.contest_files(), archive.elections()
    )
    return contest_files.file_outcomes(classified)


def lossy_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that a load would coerce and the records that it would quarantine.

    Cell parsing never fails the load: "1,204" becomes 1 and "n/a" becomes 0. This audit reports the resulting
    data loss, with one row per cell that is empty, has no digits, overflows or is altered, and one per record
    with more fields than its header.
    """
    archive = Archive(spark, data_dir)
    return reshape.find_lossy_cells(archive.contest_files(), archive.elections())


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file, record and row that a load would quarantine, with the reason.

    Previews the results_quarantine table without running the load. record_no is null for file-level
    rejections, and option_name is null for file- and record-level rejections.
    """
    return Archive(spark, data_dir).delivery().quarantine()


def contest_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers in a delivery to detect schema drift.

    Headers are compared cell by cell, so quoting and line endings are ignored. Each row includes file and
    record counts and a sample file path.
    """
    return contest_files.build_header_inventory(
        Archive(spark, data_dir).contest_files()
    )


def raw_file_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview key generation for raw files: key columns, sample ids and id-like columns.

    Returns one row per file that `key_contest_files` can process. columns_at_risk counts the headers that
    merely contain "id", such as a candidate named David, which `drop_any_id` would remove.
    """
    return keying.build_key_report(Archive(spark, data_dir).raw_contest_files())


def repeated_delivery_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate precincts within each delivered contest, and the surplus votes they would add.

    A full load does not deduplicate records or files, so these precincts would be double-counted.
    counts_differ distinguishes a correction from an exact duplicate.
    """
    return upkeep.repeated_precincts(Archive(spark, data_dir).delivery().rows())


def recount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the counts that a delivery would add, remove or change in contests that are already stored.

    Compares the latest stored and delivered rows per contest, precinct and option, and returns only the
    differences, with their vote_delta. Rows without a precinct id are excluded. Nothing is written.
    """
    archive = Archive(spark, data_dir)
    stored = archive.results().filter("precinct_id is not null")
    recounts = archive.delivery().of_contests_in(stored)
    return upkeep.recount_changes(stored, recounts.rows())
