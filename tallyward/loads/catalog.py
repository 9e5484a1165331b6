"""Publish the election catalog with patches applied."""

from pyspark.sql import DataFrame

from tallyward.operators.ingest.catalog import apply_patches, find_skipped_patches
from tallyward.runtime import run_concurrently
from tallyward.sources.database import Database


def publish_patched(
    database: Database, elections: DataFrame, patches: DataFrame
) -> DataFrame:
    """Publish `elections` with `patches` applied, quarantine skipped patches, and return the new catalog."""
    run_concurrently(
        database.spark,
        lambda: database.publish_catalog(apply_patches(elections, patches)),
        lambda: database.save(
            "patch_quarantine", find_skipped_patches(elections, patches)
        ),
    )
    return database.catalog()
