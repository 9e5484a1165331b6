"""Checks that a canvass board runs before it certifies results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    max_by,
    sha2,
    sort_array,
    try_divide,
    when,
)

from tallyward.functions.numbers import PERCENT_TOLERANCE
from tallyward.functions.text import (
    ID_DIGITS,
    blank_to_null,
    is_digits,
    make_precinct_id,
    restore_leading_zero,
    zero_fill,
)
from tallyward.operators.analysis.tallies import (
    is_vote,
    get_precinct_vote_rows,
    sum_precinct_option_votes,
    compute_precinct_shares,
    vote_rows,
    with_ranks,
)
from tallyward.operators.analysis.turnout import get_precinct_ballots
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.numbering import rank_within_groups, with_median
from tallyward.operators.common.relational import computed_once, lookup
from tallyward.operators.ingest.upkeep import latest_stored
from tallyward.runtime import materialize
from tallyward.schemas import (
    CONTEST_KEY,
    CONTEST_OPTION_KEY,
    CONTEST_PRECINCT_KEY,
    ELECTION_PRECINCT_KEY,
)

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
ROBUST_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def reconcile(results: DataFrame) -> DataFrame:
    """Return precinct results with duplicate options, mismatched totals or percents, or more votes than ballots."""
    percent_error = expr(
        "abs(option_percent - if(total_votes > 0, 100d * option_votes / total_votes, 0))"
    )
    option_totals = sum_precinct_option_votes(
        get_precinct_vote_rows(results),
        CONTEST_PRECINCT_KEY,
        count("*").alias("copies"),
        F.max("total_votes").alias("stated_total"),
        F.max(percent_error).alias("percent_error"),
    )
    precinct_totals = option_totals.groupBy(*CONTEST_PRECINCT_KEY).agg(
        F.sum("votes").alias("option_sum"),
        *[
            F.max(name).alias(name)
            for name in ("stated_total", "copies", "percent_error")
        ],
    )
    flagged = lookup(
        precinct_totals, get_precinct_ballots(results), ELECTION_PRECINCT_KEY
    ).selectExpr(
        *CONTEST_PRECINCT_KEY,
        "option_sum",
        "stated_total",
        "copies > 1 as has_repeats",
        "option_sum != stated_total as total_mismatch",
        f"percent_error > {PERCENT_TOLERANCE}d as percent_mismatch",
        "coalesce(option_sum > ballots, false) as over_ballots",
    )
    return flagged.filter(
        "has_repeats or total_mismatch or percent_mismatch or over_ballots"
    )


def find_missing_options(results: DataFrame) -> DataFrame:
    """Return contests where most precincts report a total greater than the sum of their options.

    This indicates a dropped column, for example when a loose match on "id" drops a candidate named David.
    """
    precinct_totals = (
        latest_stored(vote_rows(results))
        .groupBy(*CONTEST_PRECINCT_KEY)
        .agg(
            expr("sum(option_votes) as votes"),
            expr("max(total_votes) - sum(option_votes) as lacking"),
        )
    )
    return (
        precinct_totals.groupBy(*CONTEST_KEY)
        .agg(
            expr("count(*) as precinct_count"),
            expr("count_if(lacking > 0) as short_precincts"),
            expr("sum(votes) as counted_votes"),
            expr("sum(greatest(lacking, 0)) as unaccounted_votes"),
        )
        .filter("2 * short_precincts > precinct_count")
    )


def find_missing_precincts(results: DataFrame) -> DataFrame:
    """Return precincts that took part in an election but are missing a contest most of their ward reported.

    A contest is joined to a ward's precincts only if more than half of them already report it, so the join
    at most doubles the row count regardless of ward size.
    """
    ward_key = ["election_id", "ward"]
    reported = materialize(
        results.filter("precinct_id is not null")
        .select(
            *ELECTION_PRECINCT_KEY,
            "ward",
            when(is_vote(), col("contest_id")).alias("contest_id"),
        )
        .distinct()
    )
    precinct_wards = (
        reported.select(*ELECTION_PRECINCT_KEY, "ward")
        .filter("ward is not null")
        .distinct()
    )
    precincts = precinct_wards.groupBy(*ELECTION_PRECINCT_KEY).agg(
        F.max("ward").alias("ward")
    )
    actual = (
        reported.filter("contest_id is not null")
        .select(*CONTEST_PRECINCT_KEY)
        .distinct()
    )
    incomplete_contests = (
        lookup(actual, precincts, ELECTION_PRECINCT_KEY, "inner")
        .groupBy(*ward_key, "contest_id")
        .agg(count("*").alias("reporting_precincts"))
        .transform(
            lookup,
            precincts.groupBy(*ward_key).agg(count("*").alias("ward_precincts")),
            ward_key,
            "inner",
        )
        .filter(
            "reporting_precincts < ward_precincts and ward_precincts < 2 * reporting_precincts"
        )
    )
    expected = lookup(precincts, incomplete_contests, ward_key, "inner")
    return lookup(expected, actual, CONTEST_PRECINCT_KEY, "left_anti").select(
        *CONTEST_PRECINCT_KEY, "ward", "reporting_precincts", "ward_precincts"
    )


def find_ballot_styles(results: DataFrame) -> DataFrame:
    """Return each election's distinct sets of contests and how many precincts voted on exactly that set."""
    contest_ids = array_join(
        sort_array(collect_set("contest_id")).cast("array<string>"), ","
    )
    return (
        get_precinct_vote_rows(results)
        .select(*CONTEST_PRECINCT_KEY)
        .distinct()
        .groupBy(*ELECTION_PRECINCT_KEY)
        .agg(contest_ids.alias("contest_ids"), count("*").alias("contest_count"))
        .groupBy("election_id", "contest_ids", "contest_count")
        .agg(
            count("*").alias("precinct_count"),
            F.min("precinct_id").alias("first_precinct_id"),
        )
    )


def find_double_counts(results: DataFrame) -> DataFrame:
    """Return contests with results loaded more than once, and the winner before and after deduplication."""
    padded = vote_rows(results).withColumn(
        "precinct_id", restore_leading_zero("precinct_id")
    )
    latest_votes = max_by("option_votes", "result_id").alias("last")
    by_precinct = sum_precinct_option_votes(
        padded, CONTEST_PRECINCT_KEY, count("*").alias("copies"), latest_votes
    )
    option_totals = by_precinct.groupBy(*CONTEST_OPTION_KEY).agg(
        expr("sum(votes) as votes"),
        expr("sum(if(precinct_id is null, 0, copies - 1)) as surplus_rows"),
        expr("sum(if(precinct_id is null, 0, votes - last)) as surplus_votes"),
    )
    stored_ranks = with_ranks(option_totals, CONTEST_KEY).withColumnRenamed(
        "is_winner", "wins_as_stored"
    )
    return (
        with_ranks(
            stored_ranks.withColumn("votes", expr("votes - surplus_votes")), CONTEST_KEY
        )
        .groupBy(*CONTEST_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("surplus_rows", "surplus_votes")],
            expr("max(if(wins_as_stored, option_name, null)) as stored_winner"),
            expr("max(if(is_winner, option_name, null)) as repaired_winner"),
        )
        .filter("surplus_rows > 0")
        .withColumn(
            "changes_winner", expr("stored_winner is distinct from repaired_winner")
        )
    )


def find_key_mismatches(results: DataFrame) -> DataFrame:
    """Return each election's precinct ids that do not match their ward and precinct, and so map incorrectly."""
    precincts = results.groupBy("election_id", "ward", "precinct", "precinct_id").agg(
        count("*").alias("result_rows")
    )
    precinct_id = col("precinct_id")
    padded_id = when(
        is_digits(precinct_id), zero_fill(precinct_id, ID_DIGITS)
    ).otherwise(precinct_id)
    problem = (
        when(isnull(blank_to_null(precinct_id)), "missing")
        .when(padded_id != col("expected_id"), "different")
        .when(padded_id != precinct_id, "lost_zero")
    )
    return (
        computed_once(
            precincts, expected_id=make_precinct_id(col("ward"), col("precinct"))
        )
        .withColumn("problem", problem)
        .filter("problem is not null")
    )


def find_outlier_shares(
    results: DataFrame, min_precincts: int = 10, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return precinct vote shares that are outliers for their option, based on median absolute deviation."""
    abs_deviation = expr("abs(vote_share - median_share)")

    def compute_unskewed_stats(df: DataFrame) -> DataFrame:
        option_window = Window.partitionBy(*CONTEST_OPTION_KEY)
        group_size = count("*").over(option_window)
        median = F.median("vote_share").over(option_window)
        return (
            compute_precinct_shares(df.repartition(*CONTEST_KEY))
            .withColumns({"group_size": group_size, "median_share": median})
            .withColumn("spread", F.median(abs_deviation).over(option_window))
        )

    def compute_skewed_stats(df: DataFrame) -> DataFrame:
        shares = compute_precinct_shares(df)
        shares_with_median = with_median(
            shares, CONTEST_OPTION_KEY, "vote_share", "precinct_id", "median_share"
        )
        deviations = shares_with_median.withColumn("distance", abs_deviation)
        return with_median(
            deviations, CONTEST_OPTION_KEY, "distance", "precinct_id", "spread"
        ).drop("distance")

    z_score = try_divide(ROBUST_SCALE * expr("vote_share - median_share"), "spread")
    return (
        transform_with_skew_handling(
            get_precinct_vote_rows(results),
            CONTEST_KEY,
            compute_unskewed_stats,
            compute_skewed_stats,
        )
        .filter(col("group_size") >= min_precincts)
        .select(
            *CONTEST_OPTION_KEY,
            "precinct_id",
            "vote_share",
            "median_share",
            z_score.alias("robust_score"),
        )
        .filter(F.abs("robust_score") > threshold)
    )


def draw_audit_sample(results: DataFrame, one_in: int, seed: str) -> DataFrame:
    """Sample one in `one_in` precincts (rounded up) for a hand count, stratified by election and ward.

    A precinct's ticket is the SHA-256 hash of `<seed>|<election_id>|<precinct_id>`. The lowest tickets are
    selected, so anyone can reproduce the sample.
    """
    sampling_frame = (
        get_precinct_vote_rows(results)
        .select(*ELECTION_PRECINCT_KEY, "ward")
        .distinct()
    )
    tickets = (
        sampling_frame.groupBy(*ELECTION_PRECINCT_KEY)
        .agg(F.max("ward").alias("ward"))
        .withColumn(
            "ticket", sha2(concat_ws("|", lit(seed), *ELECTION_PRECINCT_KEY), 256)
        )
    )
    return (
        rank_within_groups(
            tickets, ["election_id", "ward"], ["ticket"], "draw_order", "stratum_size"
        )
        .filter((col("draw_order") - 1) * one_in < col("stratum_size"))
        .select(
            *ELECTION_PRECINCT_KEY,
            "ward",
            "stratum_size",
            col("draw_order").cast("int"),
            "ticket",
        )
    )
