"""Data quality checks for source layers and stored boundaries."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.geography import vintages
from tallyward.operators.ingest import layers
from tallyward.operators.ingest.boundary_load import LayerDelivery
from tallyward.sources.archive import Archive


def profile_boundary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each GeoJSON file's document type, feature count and first feature's properties.

    Use this on an unfamiliar delivery to find which property holds the precinct id. Returns one row per file;
    the profile columns are null for unreadable files.
    """
    return layers.profile_layers(Archive(spark, data_dir).layers())


def audit_boundary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, empty and all-zero precinct ids in each source layer.

    Run this before a load, which drops duplicates and generates replacements for empty and zero ids. Returns
    one row per file with the property used as the id and counts based on the raw ids. Files that are unreadable
    or have no id property are reported in `status` and do not fail the audit.
    """
    return layers.audit_keys(Archive(spark, data_dir).layers())


def boundary_id_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each layer's ids by length and report whether a load would zero-pad them.

    Tools that store ids as numbers turn 01001 into 1001. A load assumes this happened if a file's ids are all
    numeric and the most common length is four. Returns one row per file and length.
    """
    return layers.count_id_lengths(Archive(spark, data_dir).layers())


def duplicate_boundary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate ids in each source vintage, within one file or across files.

    A load deduplicates features by id, so each row indicates geometries that would be dropped; `first_file` and
    `first_position` locate the first occurrence. Raw ids are compared, and missing ids are grouped as one id.
    """
    return layers.duplicate_ids(
        layers.extract_identified_features(Archive(spark, data_dir).layers())
    )


def duplicate_boundary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature whose id is duplicated within its layer, including the first occurrence.

    This is the full list to send back to the layer's provider. `feature_position` is 1-based.
    """
    features = layers.duplicate_features(
        layers.extract_identified_features(Archive(spark, data_dir).layers())
    )
    return features.select(*layers.FEATURE_KEY, "raw_id", "feature_count")


def top_duplicate_features(
    spark: SparkSession, data_dir: str, *, ids_per_file: int = 5
) -> DataFrame:
    """Show the feature properties for each layer's most duplicated ids (five by default).

    The other properties usually show whether a duplicate is a split precinct or a typo. Returns one row per
    feature for the top `ids_per_file` ids, with ties broken by id.
    """
    features = layers.extract_identified_features(Archive(spark, data_dir).layers())
    property_text = layers.property_text("properties").alias("property_text")
    return layers.duplicate_features(features, ids_per_file).select(
        *layers.FEATURE_KEY, "raw_id", "id_rank", "feature_count", property_text
    )


def bad_boundary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every empty or all-zero id in the source layers and the stored table.

    These boundaries can never be joined to a result. Rows with origin `layer` give a file and position, and
    rows with origin `stored` give a `precinct_geometry_id`.
    """
    archive = Archive(spark, data_dir)
    return layers.find_invalid_ids(
        layers.extract_identified_features(archive.layers()), archive.boundaries()
    )


def boundary_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source features whose geometry is missing, malformed, out of range or self-intersecting.

    Each is listed once, with its most basic `problem`: no_geometry, wrong_type, bad_ring, out_of_range or
    self_crossing. A load quarantines the first three but stores the last two unchanged.
    """
    return layers.audit_shapes(Archive(spark, data_dir).layers())


def vintage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored boundaries and all-zero ids in each year range.

    This is the final check of a boundary load. Ranges are sorted oldest first, and an open-ended range is
    formatted as `2022-present`.
    """
    return vintages.count_boundaries_by_vintage(Archive(spark, data_dir).boundaries())


def replaced_vintage_samples(
    spark: SparkSession, data_dir: str, *, per_vintage: int = 5
) -> DataFrame:
    """Show the first stored ids (five by default) of each vintage that the source layers would replace.

    A load overwrites an entire vintage, so `stored_rows` gives the number of rows affected and the ids show
    their format. Vintages with no loadable features are left unchanged and are not listed.
    """
    archive = Archive(spark, data_dir)
    years = vintages.get_vintage_years(LayerDelivery.of(archive.layers()).vintages())
    return vintages.sample_ids(
        vintages.get_stored_ids(archive.boundaries(), years), per_vintage
    )


def boundary_range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored boundaries of the same precinct with overlapping years, which would double-count votes.

    Ranges are inclusive, and a null end is unbounded. Each row includes the number of conflicting rows and
    their minimum id.
    """
    return vintages.find_range_conflicts(Archive(spark, data_dir).boundaries())
