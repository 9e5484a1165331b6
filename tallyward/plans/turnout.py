"""Turnout reports and maps."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.analysis import turnout
from tallyward.operators.geography import autocorrelation, interpolation, map_classes
from tallyward.operators.geography.neighbourhoods import PrecinctGraph
from tallyward.sources.archive import Archive


def turnout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registered voters, ballots and turnout to ward and election level.

    Only precincts with both counts and at least one registered voter are included. Turnout is the ratio of
    the sums, and can exceed 1 if the two counts were swapped. area_level distinguishes election totals from
    unknown wards.
    """
    return turnout.roll_up_turnout(Archive(spark, data_dir).results())


def ballot_rolloff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contest's roll-off: the share of voters who cast a ballot but skipped the contest.

    The denominator only includes ballots from precincts that voted in the contest, so a district race is not
    compared with the citywide total. Roll-off is negative when votes exceed ballots.
    """
    return turnout.rolloff(Archive(spark, data_dir).results())


def turnout_change(
    spark: SparkSession, data_dir: str, *, moving_span: int = 3
) -> DataFrame:
    """Compute each precinct's turnout change between consecutive elections, with a moving average of turnout.

    Elections are ordered by date, and those without a date are excluded. The moving average covers the last
    `moving_span` elections. After redistricting, the same precinct id may refer to a different area.
    """
    return turnout.changes(Archive(spark, data_dir).results(), moving_span)


def primary_ballot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's support by precinct from the ballots cast in same-day primaries.

    Each party's primary is a separate election, with a catalog label such as "2016 Primary - Meadow".
    Returns one row per date, precinct and party.
    """
    archive = Archive(spark, data_dir)
    return turnout.compute_primary_split(archive.results(), archive.elections())


def turnout_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each election's precincts to turnout quintiles and join them to their boundaries.

    Class 1 has the lowest turnout. Quintiles are exact, and precincts with equal turnout always share a
    class. Precincts without a boundary are included, with a null geometry id.
    """
    archive = Archive(spark, data_dir)
    return map_classes.assign_quantile_classes(archive.results(), archive.boundaries())


def natural_turnout_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each election's precincts to five turnout classes using natural breaks.

    Unlike quantiles, natural breaks fall at gaps in the distribution, so similar precincts share a class.
    class_mean provides the legend values. Elections with fewer than five distinct turnout values are excluded.
    """
    return map_classes.assign_natural_break_classes(Archive(spark, data_dir).results())


def turnout_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of precinct turnout for each election.

    Uses Moran's I over the mapped precincts: near 1 if high and low turnout are spatially clustered, and near
    0 if they are randomly distributed. It is null if no precincts are adjacent or turnout has zero variance.
    """
    archive = Archive(spark, data_dir)
    return autocorrelation.morans_i(
        archive.results(), PrecinctGraph.of(archive.boundaries())
    )


def turnout_hot_spots(
    spark: SparkSession, data_dir: str, *, threshold: float = 1.5
) -> DataFrame:
    """Find turnout hot spots, cold spots and spatial outliers using local Moran's I.

    local_i is a precinct's turnout z-score within the election times its neighbours' mean z-score. Values
    above `threshold` indicate a hot or cold spot. Values below `-threshold` indicate an outlier whose counts
    should be reviewed. The score is for ranking precincts and is not a significance test.
    """
    archive = Archive(spark, data_dir)
    return autocorrelation.find_hot_spots(
        archive.results(), PrecinctGraph.of(archive.boundaries()), threshold
    )


def fill_missing_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing turnout as the mean of the neighbouring precincts' observed or imputed values.

    Used to fill gaps in turnout maps. Returns one row per mapped precinct that took part in an election but
    has no turnout. Estimates with fewer `hops` to an observed value are more reliable. Both the estimate and
    `hops` are null if no observed value is reachable.
    """
    archive = Archive(spark, data_dir)
    return interpolation.interpolate_turnout(
        archive.results(), PrecinctGraph.of(archive.boundaries())
    )
