"""Data quality checks to run on stored results before certification."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.analysis import canvass
from tallyward.sources.archive import Archive


def reconcile_precinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find precinct results with inconsistent votes, totals or percentages, or more votes than ballots cast.

    Returns one row per contest and precinct that fails any of four checks, with a flag for each: a duplicate
    option, votes that do not sum to the reported total, a percentage outside rounding tolerance, and more
    votes than ballots.
    """
    return canvass.reconcile(Archive(spark, data_dir).results())


def missing_option_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contests that are likely missing an option because most of their totals exceed the listed votes.

    A shortfall in a few precincts suggests data entry errors, but one across a contest suggests that a column
    was dropped from the source file. `unaccounted_votes` is the total that column would have held.
    """
    return canvass.find_missing_options(Archive(spark, data_dir).results())


def missing_precinct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find precincts with no results for a contest that most of their ward voted on.

    Other checks cannot detect a record that is missing entirely. Districts can split a ward, so the closer
    `reporting_precincts` is to `ward_precincts`, the more likely the gap is an error. A precinct with multiple
    wards is assigned to the highest-numbered one, and precincts without a ward are skipped.
    """
    return canvass.find_missing_precincts(Archive(spark, data_dir).results())


def ballot_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each election's ballot styles: the distinct sets of contests that its precincts voted on.

    They should match the printed ballots. A style with a single precinct often means that a record is
    missing or assigned to the wrong contest.
    """
    return canvass.find_ballot_styles(Archive(spark, data_dir).results())


def double_counted_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contests whose results were loaded twice, and report whether the duplicates change the winner.

    This previews `repair_stored_results`: the rows and votes it would remove from each affected contest, and
    the winner before and after. A tie has no winner.
    """
    return canvass.find_double_counts(Archive(spark, data_dir).results())


def precinct_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored precinct ids that are missing, unpadded or inconsistent with their ward and precinct.

    These results join to the wrong boundary or to none. Returns one row per election and location, with the
    expected id and the number of affected results. If the ward or precinct is missing, `expected_id` is null,
    but a missing or unpadded id is still reported.
    """
    return canvass.find_key_mismatches(Archive(spark, data_dir).results())


def outlier_precinct_shares(
    spark: SparkSession, data_dir: str, *, threshold: float = canvass.OUTLIER_SCORE
) -> DataFrame:
    """Find precinct vote shares that are outliers within their contest, such as those from swapped columns.

    Each share is scored by its deviation from the option's median, scaled by the median absolute deviation
    (MAD), which is robust to outliers. A share is reported if its absolute score exceeds `threshold`.
    Options with fewer than ten precincts or a MAD of zero are skipped.
    """
    return canvass.find_outlier_shares(
        Archive(spark, data_dir).results(), threshold=threshold
    )


def audit_precinct_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 20, seed: str = "audit"
) -> DataFrame:
    """Draw a reproducible sample of precincts (5% by default), stratified by ward, for a hand count.

    Each election's precincts are ranked within their ward by a SHA-256 hash seeded with `seed`, and the lowest
    hashes are selected: one in `one_in`, and at least one per ward. Vote counts do not affect the sample.
    """
    return canvass.draw_audit_sample(Archive(spark, data_dir).results(), one_in, seed)
