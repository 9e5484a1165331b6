"""Jobs that load and maintain the boundary table and the turnout sheet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from tallyward.functions.shapes import point_count
from tallyward.loads import boundaries as loads
from tallyward.operators.common.relational import spread
from tallyward.operators.geography.spatial import with_shape
from tallyward.operators.ingest import standard_layers, turnout_sheet
from tallyward.operators.ingest.boundary_load import LayerDelivery, LoadRules
from tallyward.operators.ingest.layers import resolve_ids
from tallyward.runtime import materialize, stored, run_concurrently
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database
from tallyward.sources.text_files import is_safe_relative_path

logger = logging.getLogger(__name__)


def load_precinct_boundaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    always_pad: bool = False,
    drop_heights: bool = False,
) -> DataFrame:
    """Overwrite only the incoming vintages in the boundary table, repairing their ids.

    Ids are zero-padded in files that lost their leading zeros, or in every file with `always_pad`. Within a
    vintage, empty ids then become GEN001, GEN002, etc., all-zero ids become ZERO001, etc., and features are
    deduplicated by id, keeping the first. Surrogate keys for new rows continue from the maximum stored id.
    Features with Z coordinates are quarantined unless `drop_heights` is set, which converts them to 2D.

    Each vintage is committed separately, so a rerun after a failure commits the remaining ones. A database
    without boundaries is seeded from the archive. Also writes boundary_quarantine, boundary_repairs and
    vintage_counts. Returns the full table with each geometry's `point_count`.
    """
    archive = Archive(spark, data_dir)
    database = Database(spark, out_dir)
    if archive.has("precinct_geometries"):
        database.boundaries.seed(archive.boundaries)
    loaded = with_shape(
        loads.load(database, archive.layers(), LoadRules(always_pad, drop_heights))
    )
    return loaded.withColumn("point_count", point_count("shape")).drop("shape")


def rebuild_boundary_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the boundary table with its declared schema via backup and restore, preserving every row.

    Use this after a schema change. It can be interrupted at any step and rerun, and it fails unless the
    restored table's row count matches precinct_geometries_backup. Returns the rebuilt table.
    """
    database = Database(spark, out_dir)
    database.boundaries.seed(Archive(spark, data_dir).boundaries)
    for step in loads.rebuild(database):
        logger.info("Boundary table: %s", step)
    return database.boundaries.read()


def vintage_reload_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    always_pad: bool = False,
    drop_heights: bool = False,
) -> DataFrame:
    """Preview which precincts a boundary load would add, remove, reshape or leave unchanged.

    Returns one row per incoming vintage and precinct id, after id repairs. A geometry is unchanged if it has
    the same points in the same order as the latest stored row, regardless of number formatting.
    """
    archive = Archive(spark, data_dir)
    delivery = LayerDelivery.of(archive.layers(), LoadRules(always_pad, drop_heights))
    return delivery.changes_to(archive.boundaries())


def boundary_id_repairs(
    spark: SparkSession,
    data_dir: str,
    *,
    always_pad: bool = False,
    drop_heights: bool = False,
) -> DataFrame:
    """Preview how many ids a boundary load would pad, generate, rename and drop in each vintage.

    A high drop count usually means that the wrong property is being used as the id. Nothing is written.
    """
    archive = Archive(spark, data_dir)
    return LayerDelivery.of(
        archive.layers(), LoadRules(always_pad, drop_heights)
    ).repair_counts()


def standardize_boundary_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a copy of each source layer in which every feature has the standard precinct_id property.

    This gives other tools a single join key between any layer and the results. Numeric ids are zero-padded to
    five digits; everything else is preserved, including duplicates and invalid geometries. The copies keep their
    paths in a new version of standard_layers. Files that are unreadable or have no id property are recorded in
    standardizing_failures. Returns each rewritten feature with its original and standardized id.
    """
    database = Database(spark, out_dir)
    resolved = resolve_ids(
        standard_layers.with_json_members(Archive(spark, data_dir).layers())
    ).drop("features")
    files = stored(resolved, "layers")
    valid_files = files.filter("problem is null")
    features = stored(standard_layers.standardize_features(valid_files), "features")
    fragments = standard_layers.build_layer_fragments(valid_files, features).filter(
        is_safe_relative_path("file_path")
    )
    reason = coalesce(
        "problem", when(~is_safe_relative_path("file_path"), "unsafe_path")
    )
    failures = files.select("file_path", reason.alias("reason")).dropna()
    run_concurrently(
        spark,
        lambda: database.publish_files("standard_layers", fragments),
        lambda: database.save("standardizing_failures", failures.distinct()),
    )
    return features


def load_turnout_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the turnout sheet as a typed table, with a map extract and a list of unparseable geometries.

    No rows are dropped: invalid numbers and non-polygon geometries become null, and fractional counts are
    rounded. Writes precinct_turnout, turnout_map and turnout_geometry_failures, and returns
    precinct_turnout.
    """
    database = Database(spark, out_dir)
    parsed = materialize(
        turnout_sheet.parse_sheet(spread(Archive(spark, data_dir).turnout_sheet()))
    )
    geometry_failures = parsed.filter("geometry_wkt is null").select(
        "ward_precinct", "ward_preci", "bad_geometry"
    )
    table, _, _ = run_concurrently(
        spark,
        lambda: database.save("precinct_turnout", parsed.drop("bad_geometry")),
        lambda: database.save("turnout_map", turnout_sheet.turnout_map(parsed)),
        lambda: database.save("turnout_geometry_failures", geometry_failures),
    )
    return table


def turnout_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the turnout sheet values that are inconsistent or that a load would set to null or round.

    Returns one row per cell. Its `problem` is empty, not_a_number, overflow or rounded; exceeds_voters for
    more ballots than registered voters; or mismatch for a turnout that is not the ratio of the two.
    """
    return turnout_sheet.find_suspect_cells(Archive(spark, data_dir).turnout_sheet())


def turnout_map_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ward, precinct, turnout and geometry of each turnout sheet row, without writing anything.

    Values are parsed as in `load_turnout_table`.
    """
    sheet = spread(Archive(spark, data_dir).turnout_sheet())
    return turnout_sheet.turnout_map(turnout_sheet.parse_sheet(sheet))
