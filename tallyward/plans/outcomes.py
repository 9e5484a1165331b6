"""Election outcome reports: winners, margins and breakdowns by area."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.analysis import candidates, runoffs, tallies
from tallyward.sources.archive import Archive


def contest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's votes, vote share and rank, and flag the winners.

    Votes are summed over all stored rows, so run `repair_stored_results` first if files were loaded twice.
    Options with equal votes share a rank, and a tied contest has no winner.
    """
    return tallies.compute_standings(Archive(spark, data_dir).results())


def precinct_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and margin for each contest and precinct.

    Intended for winner maps. The margin is the lead over the runner-up as a share of the precinct's votes.
    Precincts that are tied or have no votes are kept with a null winner.
    """
    return tallies.precinct_winners(Archive(spark, data_dir).results())


def ward_vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each option's votes and vote share to ward and contest level.

    The output corresponds to an official canvass table. Contest totals and unknown wards both have a null
    ward; use area_level to distinguish them.
    """
    return tallies.roll_up_by_ward(Archive(spark, data_dir).results())


def referendum_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referendum's outcome and the number of precincts won by each side.

    A contest is a referendum if all of its options are yes or no (case-insensitive). A simple majority
    decides, and equal votes give the outcome `tied`.
    """
    return tallies.referendum_outcomes(Archive(spark, data_dir).results())


def closest_contests(
    spark: SparkSession, data_dir: str, *, per_year: int = 10
) -> DataFrame:
    """List each year's closest contests, where a recount is most likely.

    Contests are ranked by the margin between the top two options, as a share of all votes in the contest.
    Unopposed contests are excluded. `per_year` limits the number of contests returned for each year.
    """
    return tallies.find_closest_contests(Archive(spark, data_dir).results(), per_year)


def bellwether_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each precinct by how often it voted for the winner and how closely it matched the winner's share.

    Only includes opposed contests with a single winner in which the precinct cast votes. A tie within the
    precinct does not count as voting for the winner.
    """
    return tallies.score_bellwethers(Archive(spark, data_dir).results())


def runoff_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each runoff to its first round, and flag winners who trailed in the first round.

    The data has no key linking the rounds. A two-option contest is treated as the runoff of an earlier
    contest with the same name and year, more options, both finalists and at least one precinct in common.
    Returns one row per finalist.
    """
    return runoffs.get_finalists(
        runoffs.match_runoffs(Archive(spark, data_dir).results())
    )


def candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's contest count, win count, total votes, and first and last year.

    Names are normalized to lowercase with single spaces. The yes, no and write-in options are excluded, and
    ties do not count as wins.
    """
    return candidates.summarize_candidate_history(Archive(spark, data_dir).results())


def candidate_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in a candidate's precinct vote share since their previous run for the same office.

    Runs are matched on precinct id, contest name and option name, and ordered by election date. First runs
    are omitted. After redistricting, the same precinct id may refer to a different area.
    """
    return candidates.compute_swings(Archive(spark, data_dir).results())


def candidate_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster variants of a candidate's name that differ in case, initials, nicknames or typos.

    Two full names are linked if they appear in the same ward and have an edit distance of at most 1 after
    removing initials and quoted nicknames. Returns every stored name with the lexicographically smallest name
    in its connected component.
    """
    return candidates.cluster_names(Archive(spark, data_dir).results())
