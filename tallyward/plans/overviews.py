"""Summary reports on the results table."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.analysis import sketches, views
from tallyward.operators.geography import vintages
from tallyward.sources.archive import Archive
from tallyward.sources.database import Database


def election_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct contests and precincts for each election date.

    Returns one row per year and raw date string, in ascending year order. Elections held on the same date,
    such as two parties' primaries, are counted together.
    """
    return views.election_summary(Archive(spark, data_dir).results())


def contest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contest's precincts and sum the precinct totals across all option rows.

    Returns one row per year, date, contest id and name, ordered by year and id. total_votes counts each vote
    once per option: a three-option contest with 25 votes reports 75. Use `contest_standings` for votes cast.
    """
    return views.contest_summary(Archive(spark, data_dir).results())


def mapping_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum votes by year, contest, precinct and option for choropleth maps.

    Rows are ordered by year, contest, precinct and option. Elections in the same year are aggregated together
    where they share a contest id and name.
    """
    return views.mapping_data(Archive(spark, data_dir).results())


def results_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elections, contest ids and records in the results table.

    Returns a single row of post-load statistics. A contest id shared by several elections is counted once.
    """
    return views.compute_load_stats(Archive(spark, data_dir).results())


def results_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each precinct's votes to the boundary in effect in the election year.

    Returns the same rows as `mapping_data`, with null geometry where no boundary matches. If several
    boundaries cover the year, only the latest is used, so the join never duplicates votes.
    """
    archive = Archive(spark, data_dir)
    return vintages.results_with_geometry(archive.results(), archive.boundaries())


def results_boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count precincts and votes without a boundary, and boundaries without results, for each year.

    This measures how complete a year's map will be. Many unmatched rows on both sides indicate inconsistent
    id formats or a boundary vintage with the wrong validity range.
    """
    archive = Archive(spark, data_dir)
    return vintages.compute_boundary_coverage(archive.results(), archive.boundaries())


def unmapped_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the precincts missing from each year's map, with a reason code.

    `cause` is no_year if the result's year is null, no_shape if the boundary likely_geometry_id is in effect
    but has no usable geometry, and leading_zeros if that boundary matches only after stripping leading zeros.
    It is other_years if the id only has boundaries in other years, and unknown_id otherwise.
    """
    archive = Archive(spark, data_dir)
    return vintages.find_unmapped_precincts(
        archive.results(), archive.boundary_shapes()
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches per year, and estimate distinct precincts, contests and options from them.

    Returns one row per year, plus a total row (period_level `all`) merged from the stored yearly_sketches
    without rescanning the results. Record counts are exact; estimates have a relative error of about 1%.
    """
    sketches_df = sketches.yearly_sketches(Archive(spark, data_dir).results())
    return sketches.estimate_distinct_counts(
        Database(spark, out_dir).save("yearly_sketches", sketches_df)
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each option's precinct vote percentages, for map legends.

    Returns one row per contest and option, with the exact minimum and maximum and the approximate 10th, 50th
    and 90th percentiles. Precincts without votes are excluded.
    """
    return sketches.estimate_share_quantiles(Archive(spark, data_dir).results())


def approx_frequent_options(
    spark: SparkSession, data_dir: str, *, min_share: float = sketches.FREQUENT_SHARE
) -> DataFrame:
    """Find the option names with the most votes (heavy hitters) across the archive, in bounded memory.

    Every name with at least `min_share` of all votes is included. Estimates never overcount, and undercount
    by at most 0.01% of all_votes.
    """
    return sketches.find_frequent_options(Archive(spark, data_dir).results(), min_share)
