"""Vote totals and winners from the results table by contest, ward and precinct.

Tallies are partially aggregated before the shuffle, except for precinct-level tallies of large tables. Windows
and lists span only the options of one ballot question, so even a contest with a third of all rows causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    col,
    count,
    desc,
    expr,
    grouping,
    lead,
    rank,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tallyward.functions.numbers import share
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.relational import (
    top_n_per_group,
    lookup,
    choose_aggregation_partitions,
)
from tallyward.schemas import (
    CONTEST_KEY,
    CONTEST_OPTION_KEY,
    CONTEST_PRECINCT_KEY,
    TURNOUT_OPTIONS,
)

# SQL that encodes a precinct id as one bit in a 64-bit bitmap shared by ids with the same prefix.
_LAST_CHAR_CODE_SQL = "(ascii(right(precinct_id, 1)) + int(precinct_id != ''))"
ID_BUCKET_SQL = f"left(precinct_id, length(precinct_id) - 1) || ' ' || ({_LAST_CHAR_CODE_SQL} div 64)"
ID_BIT_SQL = f"shiftleft(1L, {_LAST_CHAR_CODE_SQL} % 64)"


def is_vote(option_name: Column | str = "option_name") -> Column:
    """Return whether an option is a vote count rather than a turnout count."""
    return ~(col(option_name) if isinstance(option_name, str) else option_name).isin(
        TURNOUT_OPTIONS
    )


def vote_rows(results: DataFrame) -> DataFrame:
    return results.filter(is_vote())


def get_precinct_vote_rows(results: DataFrame) -> DataFrame:
    """Return the vote rows with a non-null precinct_id."""
    return vote_rows(results).filter("precinct_id is not null")


def sum_option_votes(
    rows: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum `votes` by `group_keys` and option, along with any `extra_aggs`."""
    return rows.groupBy(*group_keys, "option_name").agg(
        F.sum("option_votes").alias("votes"), *extra_aggs
    )


def sum_precinct_option_votes(
    rows: DataFrame,
    group_keys: Sequence[str],
    *extra_aggs: Column,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """`option_totals` for an `area` that includes precinct_id, where the sums leave nearly every row.

    Large results are first shuffled by precinct, which also serves any later window within a precinct. Only
    hot precincts, which are `counted_in` the rows or a cheaper superset, are summed where they are read.
    """

    def aggregate(rows: DataFrame) -> DataFrame:
        return sum_option_votes(rows, group_keys, *extra_aggs)

    def repartition_and_aggregate(rows: DataFrame) -> DataFrame:
        return aggregate(rows.repartition(num_partitions, "precinct_id"))

    num_partitions = choose_aggregation_partitions(rows)
    return (
        transform_with_skew_handling(
            rows, ["precinct_id"], repartition_and_aggregate, aggregate, counted_in
        )
        if num_partitions > 1
        else aggregate(rows)
    )


def with_vote_share(totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each option's share of its group's votes, or null if the group has no votes."""
    return totals.withColumn(
        "vote_share",
        share("votes", F.sum("votes").over(Window.partitionBy(*group_keys))),
    )


def with_ranks(totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add `place` (ties share a rank) and `is_winner` (sole first place with at least one vote)."""
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("votes"))
    num_tied_or_ahead = count("*").over(rank_window)
    return totals.withColumns(
        {
            "place": rank().over(rank_window),
            "is_winner": (num_tied_or_ahead == 1) & (col("votes") > 0),
        }
    )


def get_top_two(
    totals: DataFrame, group_keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per group with leader, runner_up, their votes, area_votes and `winner`.

    `winner` is null if there is a tie or no votes. `extra_aggs` are computed over all options in the group.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("votes"), "option_name")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = totals.select(
        *group_keys,
        col("option_name").alias("leader"),
        col("votes").alias("top_votes"),
        lead("option_name").over(rank_window).alias("runner_up"),
        lead("votes", 1, 0).over(rank_window).alias("second_votes"),
        F.sum("votes").over(unbounded_window).alias("area_votes"),
        *[
            aggregate.over(unbounded_window).alias(name)
            for name, aggregate in extra_aggs.items()
        ],
        row_number().over(rank_window).alias("_rank"),
    )
    winner = expr("if(top_votes > greatest(second_votes, 0), leader, null)")
    return ranked.filter("_rank = 1").drop("_rank").withColumn("winner", winner)


def compute_precinct_shares(results: DataFrame) -> DataFrame:
    """Compute vote_share per contest, precinct and option, for precincts that cast votes in the contest."""
    totals = sum_option_votes(get_precinct_vote_rows(results), CONTEST_PRECINCT_KEY)
    return (
        with_vote_share(totals, CONTEST_PRECINCT_KEY)
        .filter("vote_share is not null")
        .drop("votes")
    )


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute each option's votes, share, place and winner flag in every contest."""
    return with_ranks(
        with_vote_share(sum_option_votes(vote_rows(results), CONTEST_KEY), CONTEST_KEY),
        CONTEST_KEY,
    )


def precinct_winners(results: DataFrame) -> DataFrame:
    """Return the winner and margin for each contest and precinct."""
    totals = sum_precinct_option_votes(
        get_precinct_vote_rows(results), CONTEST_PRECINCT_KEY
    )
    return get_top_two(totals, CONTEST_PRECINCT_KEY).select(
        *CONTEST_PRECINCT_KEY,
        "winner",
        "top_votes",
        "second_votes",
        col("area_votes").alias("precinct_votes"),
        share(expr("top_votes - second_votes"), "area_votes").alias("margin"),
    )


def roll_up_by_ward(results: DataFrame) -> DataFrame:
    """Roll up each option's votes, precinct count and share to the ward and contest levels.

    A distinct count of precincts would shuffle every row once per level. Instead, ids that differ only in
    their last character are first aggregated into a bitmap, which is exact and much smaller.
    """
    bucketed = vote_rows(results).withColumn("id_block", expr(ID_BUCKET_SQL))
    bitmap = expr(f"bit_or({ID_BIT_SQL}) as bits")
    bucket_key = [*CONTEST_OPTION_KEY, "id_block"]
    area_key = [*CONTEST_KEY, "area_level", "ward"]
    totals = (
        sum_option_votes(bucketed, [*CONTEST_KEY, "ward", "id_block"], bitmap)
        .groupingSets([[*bucket_key, "ward"], bucket_key], *bucket_key, "ward")
        .agg(
            when(grouping("ward") == 0, "ward")
            .otherwise("contest")
            .alias("area_level"),
            F.sum("votes").alias("votes"),
            zeroifnull(bit_count(bit_or("bits"))).alias("precincts"),
        )
        .groupBy(*area_key, "option_name")
        .agg(F.sum("votes").alias("votes"), F.sum("precincts").alias("precinct_count"))
    )
    return with_vote_share(totals, area_key)


def referendum_outcomes(results: DataFrame) -> DataFrame:
    """Return the outcome of each contest with only yes/no options, and how many precincts each side won."""
    is_yes, is_no = (
        col("option_name").rlike(rf"(?i)\A *{side} *\z") for side in ("yes", "no")
    )
    precinct_totals = (
        vote_rows(results)
        .groupBy(*CONTEST_PRECINCT_KEY)
        .agg(
            F.sum(when(is_yes, col("option_votes")).otherwise(0)).alias("ayes"),
            F.sum(when(is_no, col("option_votes")).otherwise(0)).alias("noes"),
            bool_and(is_yes | is_no).alias("is_question"),
        )
    )
    contest_totals = precinct_totals.groupBy(*CONTEST_KEY).agg(
        F.sum("ayes").alias("yes_votes"),
        F.sum("noes").alias("no_votes"),
        expr("count_if(precinct_id is not null and ayes > noes)").alias(
            "yes_precincts"
        ),
        expr("count_if(precinct_id is not null and noes > ayes)").alias("no_precincts"),
        bool_and("is_question").alias("is_question"),
    )
    yes_margin = col("yes_votes") - col("no_votes")
    return contest_totals.filter("is_question").select(
        *CONTEST_KEY,
        "yes_votes",
        "no_votes",
        share("yes_votes", expr("yes_votes + no_votes")).alias("yes_share"),
        when(yes_margin > 0, "passed")
        .when(yes_margin < 0, "failed")
        .otherwise("tied")
        .alias("outcome"),
        "yes_precincts",
        "no_precincts",
    )


def find_closest_contests(results: DataFrame, per_year: int) -> DataFrame:
    """Return the `per_year` contests in each year with the smallest margin as a share of their votes."""
    totals = sum_option_votes(
        vote_rows(results), CONTEST_KEY, F.max("year").alias("option_year")
    )
    margins = (
        get_top_two(totals, CONTEST_KEY, year=F.max("option_year"))
        .filter("year is not null and runner_up is not null and area_votes > 0")
        .withColumn("margin_votes", expr("top_votes - second_votes"))
        .withColumn("margin_share", share("margin_votes", "area_votes"))
    )
    return top_n_per_group(
        margins, ["year"], ["margin_share", *CONTEST_KEY], per_year, "closeness_rank"
    ).select(
        "year",
        "closeness_rank",
        *CONTEST_KEY,
        "leader",
        "runner_up",
        "margin_votes",
        "margin_share",
    )


def score_bellwethers(results: DataFrame) -> DataFrame:
    """Score each precinct on how often it chose the overall winner and how closely it matched their share."""
    contest_winners = (
        get_top_two(sum_option_votes(vote_rows(results), CONTEST_KEY), CONTEST_KEY)
        .filter("runner_up is not null and top_votes > second_votes")
        .select(
            *CONTEST_KEY,
            "leader",
            try_divide("top_votes", "area_votes").alias("overall_share"),
        )
    )
    totals = sum_precinct_option_votes(
        get_precinct_vote_rows(results), CONTEST_PRECINCT_KEY
    )
    precinct_totals = (
        lookup(totals, contest_winners, CONTEST_KEY, "inner")
        .groupBy(*CONTEST_PRECINCT_KEY)
        .agg(
            expr("sum(if(option_name = leader, votes, 0))").alias("leader_votes"),
            expr("max(if(option_name = leader, 0, votes))").alias("rival_votes"),
            F.sum("votes").alias("precinct_votes"),
            F.max("overall_share").alias("overall_share"),
        )
        .filter("precinct_votes > 0")
    )
    agreed_count = expr("count_if(leader_votes > rival_votes)")
    return precinct_totals.groupBy("precinct_id").agg(
        count("*").alias("contest_count"),
        agreed_count.alias("agreed_count"),
        (agreed_count / count("*")).alias("agreement_rate"),
        expr("avg(abs(leader_votes / precinct_votes - overall_share))").alias(
            "mean_share_gap"
        ),
    )
