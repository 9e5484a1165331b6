"""Load and maintenance jobs for the results table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.loads import results as loads
from tallyward.operators.analysis import views
from tallyward.operators.ingest import keying, upkeep
from tallyward.operators.ingest.delivery import Delivery
from tallyward.runtime import run_concurrently
from tallyward.sources import lasting_views
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database


def _prepare_load(archive: Archive, out_dir: str | None) -> tuple[Database, Delivery]:
    """Return the database and inspected delivery, seeding a missing results table from any archived results."""
    database = Database(archive.spark, out_dir)
    delivery, _ = run_concurrently(
        archive.spark,
        lambda: archive.delivery().inspected(),
        lambda: database.results.seed(archive.results_if_present),
    )
    return database, delivery


def key_contest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    drop_any_id: bool = False,
) -> DataFrame:
    """Publish a copy of each raw contest file with its old id replaced by the precinct_id join key.

    The key concatenates the ward and precinct, zero-padded to two and three digits without truncation. Both
    columns are resolved by name. Columns named id or ID are dropped; `drop_any_id` also drops columns whose
    names contain that substring.

    The copies are written to a new version of keyed_files under their original paths. Files with missing key
    columns, or with a record whose key cannot be derived, go to keying_failures. Returns each file's status
    and rewritten text.
    """
    raw_files = Archive(spark, data_dir).raw_contest_files()
    return keying.assemble_keyed_files(
        loads.publish_keyed_files(Database(spark, out_dir), raw_files, drop_any_id)
    )


def load_election_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fully refresh the results table from the delivered contest and turnout files.

    Each file is parsed using its own header, unpivoted to one row per option, and enriched with the year,
    date and contest name from the catalog. Turnout files produce two options, registered and ballots. Cells
    are parsed leniently; see `lossy_cell_audit`. Ids are assigned sequentially from 1, ordered by election,
    contest, file, option and record.

    New rows are validated before they replace the existing rows, so a failed load leaves the table unchanged.
    Also writes results_quarantine and file_outcomes, and publishes the views. Returns the new table.
    """
    return loads.refresh(
        Database(spark, out_dir), Archive(spark, data_dir).delivery().inspected()
    )


def resume_results_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_bytes: int = loads.BATCH_BYTES,
) -> DataFrame:
    """Load results in batches of elections, resuming from the last checkpoint.

    Each batch holds about `batch_bytes` of input text, and a failure loses at most one batch of work. After
    the first batch, the load reinitializes from only the archive and the table's checkpoint, so normal runs
    exercise the restart path. Resuming fails if the files or their catalog data have changed. Returns each
    election's row count and id range.
    """
    database_root = Database(spark, out_dir).root

    def create_batch_loader() -> Callable[[], bool]:
        delivery = Archive(spark, data_dir).delivery().inspected()
        return partial(
            loads.load_next_batch, Database(spark, database_root), delivery, batch_bytes
        )

    load_next_batch = create_batch_loader()
    if has_more_batches := load_next_batch():
        load_next_batch = create_batch_loader()
    while has_more_batches:
        has_more_batches = load_next_batch()
    return views.compute_id_ranges(Database(spark, database_root).results.read())


def append_new_contests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append delivered contests that are not yet in the results table, leaving existing rows unchanged.

    Contests with any existing rows are skipped, so the load is idempotent. New ids continue from the current
    maximum, and no existing files are rewritten. A database without results is seeded from the archive.
    Returns the full table.
    """
    return loads.append_new_contests(
        *_prepare_load(Archive.fitted(spark, data_dir, out_dir), out_dir)
    )


def upsert_delivered_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert recounts and new results into the results table, keyed on contest, precinct and option.

    The latest delivered row for each key replaces all matching rows and takes their minimum id, or is
    inserted with a new id if none match. Delivered rows without a precinct id are quarantined. A database
    without results is seeded from the archive. Returns the full table, with each row marked as kept, updated
    or inserted.
    """
    return loads.upsert(
        *_prepare_load(Archive.fitted(spark, data_dir, out_dir), out_dir)
    )


def archive_election_night(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each precinct's latest election night report to the results table, with totals and percentages.

    Contests with any existing rows are skipped, so the load is idempotent and never overwrites official
    results. New ids continue from the current maximum. Reports with unusable keys, an election missing from
    the catalog or counts that overflow go to reports_quarantine, with no fallback to an earlier report. A
    database without results is seeded from the archive. Returns the full table.
    """
    archive = Archive.fitted(spark, data_dir, out_dir)
    database = Database(archive.spark, out_dir)
    database.results.seed(archive.results_if_present)
    return loads.append_final_reports(database, archive.reports(), archive.elections())


def publish_lasting_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str = "elections",
) -> DataFrame:
    """Publish three persistent summary views, then upsert the delivery to show that they reflect changes.

    Any session sharing the SQL catalog can query election_summary, contest_summary and mapping_data in
    `schema`, and always sees exactly the committed rows. Returns each view's yearly totals as read from a
    separate session, `before` and `after` the upsert. See `upsert_delivered_results` for the merge semantics.
    """
    database, delivery = _prepare_load(
        Archive.fitted(spark, data_dir, out_dir), out_dir
    )
    lasting_views.publish(database, schema)
    reader_db = Database(
        Archive.fitted(spark.newSession(), database.root).spark, database.root
    )

    def snapshot_view_totals(stage: str) -> DataFrame:
        totals_df = reader_db.spark.sql(
            lasting_views.YEARLY_TOTALS_SQL.format(schema=schema)
        )
        reader_db.save(f"view_totals_{stage}", totals_df)
        return (
            database.table(f"view_totals_{stage}")
            .read()
            .selectExpr(f"'{stage}' as stage", "*")
        )

    before_df = snapshot_view_totals("before")
    loads.upsert(database, delivery)
    return before_df.union(snapshot_view_totals("after"))


def repair_stored_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the results with leading zeros restored and contest names backfilled.

    Keeps the most recently loaded row for each contest, precinct and option. All rows without a precinct id
    are kept, and result_id values are preserved. The copy is written as the results table of a new database,
    so any report can be run on both versions and compared. Returns the repaired table.
    """
    archive = Archive(spark, data_dir)
    target_table = Database(spark, out_dir).results
    if (
        target_table.exists
        and target_table.progress.get("repaired_from") != archive.root
    ):
        raise FileExistsError(
            f"{target_table.path} holds other results; the repaired ones need a new database"
        )
    repaired_df = upkeep.repair_results(archive.results(), archive.elections())
    return target_table.replace(repaired_df, repaired_from=archive.root)


def normalize_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the results as a narrow fact table with contest, precinct and option dimensions.

    Produces a star schema for reporting tools. Surrogate keys start at 1, follow the sort order of the
    dimension values and are never null, so joining the four tables reproduces the results exactly. Returns
    result_facts.
    """
    archive = Archive.fitted(spark, data_dir)
    results_df = archive.results()
    database = Database(archive.spark, out_dir)

    def save_dimension(name: str) -> DataFrame:
        return database.save(f"{name}_dimension", upkeep.dimension(results_df, name))

    dimension_dfs = run_concurrently(
        spark, *[partial(save_dimension, name) for name in upkeep.DIMENSIONS]
    )
    return database.save(
        "result_facts",
        upkeep.facts(results_df, dict(zip(upkeep.DIMENSIONS, dimension_dfs))),
    )
