"""End-to-end pipeline that builds the database from an archive."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.loads import boundaries as boundary_loads
from tallyward.loads import results as result_loads
from tallyward.loads.catalog import publish_patched
from tallyward.operators.common.relational import find_rows_to_insert, spread
from tallyward.operators.geography import vintages
from tallyward.operators.ingest import catalog, keying
from tallyward.operators.ingest.delivery import Delivery
from tallyward.runtime import run_concurrently
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tallyward.sources.folders import Folder

logger = logging.getLogger(__name__)


def build_election_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Patch the catalog, add keys to raw files, load results and boundaries, and report boundary coverage.

    The archive may contain keyed files, raw files or both; a keyed file takes precedence over a raw file with
    the same path. Returns one row per loaded contest with its row, vote and precinct counts, and the number
    of precincts that have a boundary.

    Each stage writes a completion marker with its row count. A failed stage fails the run, and rerunning with
    the same `out_dir` skips completed stages, so use a new `out_dir` if the archive has changed.
    """
    archive = Archive(spark, data_dir)
    database = Database(spark, out_dir)
    if not archive.has("contest_files") and not archive.has("raw_contest_files"):
        raise FileNotFoundError(
            f"{archive.root} has neither contest_files nor raw_contest_files"
        )
    run_once = partial(_run_once, database)

    def patch_catalog() -> DataFrame:
        return publish_patched(database, archive.elections(), archive.patches())

    def key_raw_files() -> DataFrame:
        return result_loads.publish_keyed_files(
            database, archive.read_if_present("raw_contest_files")
        )

    def load_results() -> DataFrame:
        delivered = archive.read_if_present("contest_files").drop("modified_at")
        keyed = keying.get_valid_parts(database.table(result_loads.KEYED_PARTS).read())
        files = spread(delivered, "file_path").unionByName(
            find_rows_to_insert(keyed, delivered, ["file_path"])
        )
        delivery = Delivery.of(files, catalog.parse_entries(database.catalog()))
        return result_loads.refresh(database, delivery.inspected())

    def load_boundaries() -> DataFrame:
        return boundary_loads.load(database, archive.layers())

    def run_results_stages() -> None:
        run_concurrently(
            spark, lambda: run_once(patch_catalog), lambda: run_once(key_raw_files)
        )
        run_once(load_results)

    run_concurrently(spark, run_results_stages, lambda: run_once(load_boundaries))
    database.publish_views()
    return vintages.compute_contest_coverage(
        database.results.read(), database.boundaries.read()
    )


def _run_once(database: Database, stage: Callable[[], DataFrame]) -> None:
    marker_dir = Folder(database.spark, f"{database.root}/stages")
    stage_name = stage.__name__
    if marker_dir.has(f"{stage_name}.json"):
        logger.info("Skipping %s, which has finished before", stage_name)
    else:
        marker_dir.add_note(f"{stage_name}.json", json.dumps({"rows": stage().count()}))
