"""Turnout metrics: ballots cast as a share of registered voters."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, grouping, lag, when

from tallyward.functions.labels import extract_primary_party
from tallyward.functions.numbers import share
from tallyward.functions.text import parse_day
from tallyward.operators.analysis.tallies import get_precinct_vote_rows
from tallyward.operators.common.numbering import with_lookback_columns
from tallyward.operators.common.relational import computed_once, lookup
from tallyward.schemas import (
    BALLOTS,
    CONTEST_KEY,
    CONTEST_PRECINCT_KEY,
    ELECTION_PRECINCT_KEY,
    REGISTERED,
    TURNOUT_OPTIONS,
)


def compute_precinct_turnout(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute registered voters, ballots and turnout per election and precinct; each is null if unavailable."""
    option_name = col("option_name")
    option_votes = col("option_votes")
    sums = [
        F.sum(when(option_name == name, option_votes)).alias(name)
        for name in TURNOUT_OPTIONS
    ]
    counts = (
        results.filter("precinct_id is not null")
        .groupBy(*ELECTION_PRECINCT_KEY)
        .agg(*sums, *extra_aggs)
    )
    return counts.withColumn("turnout", share(BALLOTS, REGISTERED))


def precinct_turnout(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `compute_precinct_turnout` rows with non-null turnout. `extra_aggs` cover turnout rows only."""
    turnout_rows = results.filter(col("option_name").isin(TURNOUT_OPTIONS))
    return compute_precinct_turnout(turnout_rows, *extra_aggs).filter(
        "turnout is not null"
    )


def get_precinct_ballots(results: DataFrame) -> DataFrame:
    """Return `ballots` for each election and precinct that reports a ballot count."""
    return compute_precinct_turnout(
        results.filter(col("option_name") == BALLOTS)
    ).select(*ELECTION_PRECINCT_KEY, BALLOTS)


def election_years(results: DataFrame) -> DataFrame:
    """Return each election's year, taken as the maximum across its rows."""
    return results.groupBy("election_id").agg(F.max("year").alias("year"))


def get_election_days(results: DataFrame) -> DataFrame:
    """Return each election's latest valid date as election_day, omitting elections without one."""
    dates = results.select("election_id", "election_date").distinct()
    parsed_dates = computed_once(dates, day=parse_day("election_date"))
    return (
        parsed_dates.groupBy("election_id")
        .agg(F.max("day").alias("election_day"))
        .dropna()
    )


def roll_up_turnout(results: DataFrame) -> DataFrame:
    """Roll up registered voters, ballots and turnout to the ward and election levels."""
    totals = (
        precinct_turnout(results, F.max("ward").alias("ward"))
        .groupingSets([["election_id", "ward"], ["election_id"]], "election_id", "ward")
        .agg(
            when(grouping("ward") == 0, "ward")
            .otherwise("election")
            .alias("area_level"),
            count("*").alias("precinct_count"),
            *[F.sum(name).alias(name) for name in TURNOUT_OPTIONS],
        )
    )
    turnout = share(BALLOTS, REGISTERED).alias("turnout")
    return totals.select(
        "election_id", "area_level", "ward", "precinct_count", *TURNOUT_OPTIONS, turnout
    )


def rolloff(results: DataFrame) -> DataFrame:
    """Compute each contest's roll-off: the share of ballots in its precincts with no vote in that contest."""
    votes = (
        get_precinct_vote_rows(results)
        .groupBy(*CONTEST_PRECINCT_KEY)
        .agg(F.sum("option_votes").alias("votes"))
    )
    return (
        lookup(
            votes,
            get_precinct_ballots(results).filter("ballots > 0"),
            ELECTION_PRECINCT_KEY,
            "inner",
        )
        .groupBy(*CONTEST_KEY)
        .agg(
            count("*").alias("precinct_count"),
            *[F.sum(name).alias(name) for name in (BALLOTS, "votes")],
        )
        .withColumn("rolloff", expr("(ballots - votes) / ballots"))
    )


def changes(results: DataFrame, window_size: int) -> DataFrame:
    """Return each precinct's turnout, its change since the previous election, and a moving average."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_election_id": lag("election_id").over(window),
            "turnout_change": col("turnout") - lag("turnout").over(window),
            "moving_turnout": avg("turnout").over(
                window.rowsBetween(1 - window_size, 0)
            ),
        }

    dated_turnout = lookup(
        precinct_turnout(results), get_election_days(results), ["election_id"], "inner"
    )
    return with_lookback_columns(
        dated_turnout.select("precinct_id", "election_id", "election_day", "turnout"),
        ["precinct_id"],
        ["election_day", "election_id"],
        build_trend_columns,
        reach=max(window_size - 1, 1),
        sized_by=results.filter(col("option_name") == BALLOTS)
        .select("precinct_id")
        .dropna(),
    )


def compute_primary_split(results: DataFrame, elections: DataFrame) -> DataFrame:
    """Compute each party's share of primary ballots per election day and precinct."""
    day = parse_day("election_date").alias("election_day")
    party = extract_primary_party("label").alias("party")
    primaries = elections.select("election_key", day, party).dropna()
    ballots = get_precinct_ballots(results).withColumn(
        "election_key", col("election_id").cast("string")
    )
    total_ballots = F.sum(BALLOTS).over(
        Window.partitionBy("election_day", "precinct_id")
    )
    return (
        lookup(ballots, primaries, ["election_key"], "inner")
        .groupBy("election_day", "precinct_id", "party")
        .agg(F.sum(BALLOTS).alias(BALLOTS))
        .withColumn("party_share", share(BALLOTS, total_ballots))
    )
