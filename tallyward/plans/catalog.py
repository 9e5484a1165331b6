"""Jobs that build, patch and validate the election catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.loads.catalog import publish_patched
from tallyward.operators.ingest import catalog
from tallyward.operators.ingest.contest_files import extract_path_ids
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database


def build_election_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the catalog from scraped result pages and manual entries, and publish it as JSON.

    Year and date are parsed from each page's label, and races from its drop-down list, with party tags
    removed. A manual entry overrides the scraped entry with the same key. Returns the published catalog with
    one row per election and race; an election without races keeps one row.
    """
    archive = Archive(spark, data_dir)
    database = Database(spark, out_dir)
    scraped = catalog.parse_election_pages(archive.pages())
    manual = catalog.parse_entries(archive.manual_elections())
    database.publish_catalog(catalog.merge_manual_elections(scraped, manual))
    return catalog.flatten(catalog.parse_entries(database.catalog()))


def patch_election_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the patch table to drop or rename races, and publish the patched catalog as JSON.

    The latest `drop` or `set` patch for each race is applied first. A `rotate` patch then moves an office
    prefix to the end of the name, as in "1st Ward Alderperson". Invalid patches go to patch_quarantine.
    Returns the published catalog with one row per election and race.
    """
    archive = Archive(spark, data_dir)
    entries = publish_patched(
        Database(spark, out_dir), archive.elections(), archive.patches()
    )
    return catalog.flatten(catalog.parse_entries(entries))


def skipped_catalog_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patches that cannot be applied, so their authors can fix them.

    The `reason` is unknown_kind, incomplete or unknown_election. Returns the rows that
    `patch_election_catalog` would write to patch_quarantine, without applying any patches.
    """
    archive = Archive(spark, data_dir)
    return catalog.find_skipped_patches(archive.elections(), archive.patches())


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogued elections and list their years.

    Use this as a sanity check that the expected catalog is loaded. Only entries with a numeric key are
    included, since no others can match a results directory.
    """
    return catalog.summarize(Archive(spark, data_dir).elections())


def catalog_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contest lookup table with numeric ids and parsed dates.

    There is one row per race of each election with a numeric key, and one row for an election without races.
    Unparseable keys and dates become null.
    """
    return catalog.extract_typed_contests(Archive(spark, data_dir).elections())


def catalog_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogued contests with no data, and data with no catalog entry.

    Contests marked no_data still need to be fetched. Those marked not_catalogued would load without a name or
    not at all. Keyed files, raw files and stored results all count as data, and ids are compared numerically.
    """
    archive = Archive(spark, data_dir)
    file_parts = (
        archive.contest_files()
        .drop("modified_at")
        .unionByName(archive.raw_contest_files())
    )
    paths = file_parts.filter("coalesce(lines_before, 0) = 0").select("file_path")
    return catalog.find_delivery_gaps(
        archive.elections(), extract_path_ids(paths), archive.results()
    )
