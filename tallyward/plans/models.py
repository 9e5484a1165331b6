"""Statistical models of precinct voting patterns."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.models import (
    axes,
    blocs,
    correlations,
    projection,
    transfers,
    turnout_forecast,
)
from tallyward.operators.models.profiles import MIN_PRECINCTS
from tallyward.sources.archive import Archive


def option_correlations(
    spark: SparkSession, data_dir: str, *, min_precincts: int = MIN_PRECINCTS
) -> DataFrame:
    """Correlate precinct vote shares between options in different contests of the same election.

    A high correlation means that two candidates or questions are supported in the same precincts. Returns one
    row per option pair that shares at least `min_precincts` precincts, excluding pairs where either vote
    share has zero variance.
    """
    return correlations.compute_correlations(
        Archive(spark, data_dir).results(), min_precincts
    )


def cluster_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each election's precincts into four blocs with similar voting patterns.

    Runs k-means on each precinct's vote shares for all options, with mean imputation for missing shares.
    `distance` measures how far a precinct is from its cluster centroid. An election needs at least 20
    precincts and four distinct vote share vectors.
    """
    return blocs.blocs(Archive(spark, data_dir).results())


def precinct_voting_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each election's precincts onto the first two principal components of their vote shares.

    The PCA uses the shares of all options. explained_1 and explained_2 are the explained variance ratios. An
    election needs at least 20 precincts whose vote shares are not all identical.
    """
    return axes.axes(Archive(spark, data_dir).results())


def runoff_vote_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote transfer rates from first-round options to runoff finalists using precinct counts.

    For each of the `runoff_pairs` with at least ten common precincts, the rates are fitted to the runoff
    counts. An option's two rates sum to at most 1; the remainder represents abstention. fit_error is in votes
    per precinct.
    """
    return transfers.estimate_vote_transfers(Archive(spark, data_dir).results())


def predict_precinct_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's precinct turnout from earlier years and return it with the actual turnout.

    The model combines the election type, taken from its catalog label, with a per-precinct effect. The latest
    year's counts are held out, so comparing the two columns gives an out-of-sample evaluation.
    """
    archive = Archive(spark, data_dir)
    return turnout_forecast.forecast_turnout(archive.results(), archive.elections())


def project_final_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each contest's final vote shares from the first half of its reports.

    To adjust for early-reporting bias, outstanding precincts are predicted from their stored results. Returns
    one row per option for each contest with at least 20 reporting precincts, including the early and final
    shares for comparison.
    """
    archive = Archive(spark, data_dir)
    return projection.project_shares(archive.reports(), archive.results())
