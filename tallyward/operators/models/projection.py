"""Project a contest's final vote shares from the first half of its reports.

Early-reporting precincts are a biased sample. A ridge regression of their shares on their historical PCA
scores predicts the shares of the outstanding precincts, whose historical sizes estimate the remaining votes.
The regression has two features, so it is solved in closed form from grouped sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tallyward.functions.numbers import share
from tallyward.operators.analysis.reports import (
    REPORT_ORDER,
    latest_reports,
    get_valid_reports,
    with_vote_counts,
)
from tallyward.operators.analysis.tallies import get_precinct_vote_rows
from tallyward.operators.common.numbering import rank_within_groups
from tallyward.operators.common.relational import (
    keep_first_per_group,
    lookup,
    semi_join,
)
from tallyward.operators.models.axes import axes
from tallyward.operators.models.profiles import MIN_PRECINCTS
from tallyward.runtime import materialize, run_concurrently
from tallyward.schemas import (
    CONTEST_KEY,
    CONTEST_OPTION_KEY,
    CONTEST_PRECINCT_KEY,
    ELECTION_PRECINCT_KEY,
    RESULT_KEY,
)

# L2 regularization strength, equivalent to this many extra precincts in which the features have no effect.
RIDGE_PENALTY = 0.3


def project_shares(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Return each option's early share (first half of its contest's reports), final share and projected share."""
    nonempty_reports = with_vote_counts(
        latest_reports(get_valid_reports(reports))
    ).filter("precinct_votes > 0")
    ranked, history = run_concurrently(
        results.sparkSession,
        lambda: rank_within_groups(
            nonempty_reports, CONTEST_KEY, REPORT_ORDER, "arrival", "precincts"
        ),
        lambda: materialize(_summarize_past_precincts(results)),
    )
    eligible_reports = ranked.filter(col("precincts") >= MIN_PRECINCTS)
    flagged_reports = eligible_reports.selectExpr(
        "*", "arrival <= precincts div 2 as early"
    )
    precincts = materialize(
        _with_historical_features(flagged_reports, history, results)
    )

    # The regression coefficients times the difference in feature means between outstanding and early precincts.
    late_swing_sql = """
        (shift_x * ((yy + ridge) * pull_x - xy * pull_y) + shift_y * ((xx + ridge) * pull_y - xy * pull_x))
        / ((xx + ridge) * (yy + ridge) - xy * xy)"""
    expected = expr(
        f"greatest(early_share, 0) + still_to_come * greatest(early_share + {late_swing_sql}, 0)"
    )
    return (
        _aggregate_by_option(precincts)
        .join(_aggregate_by_contest(precincts), CONTEST_KEY)
        .selectExpr(
            "*",
            "early / early_votes as early_share",
            f"{RIDGE_PENALTY} * (xx + yy) / early_precincts + 1e-9 as ridge",
            "(early_x - early * mean_x) / early_votes as pull_x",
            "(early_y - early * mean_y) / early_votes as pull_y",
        )
        .select(
            *CONTEST_OPTION_KEY,
            "early_share",
            share("final", "final_votes").alias("final_share"),
            share(
                expected, F.sum(expected).over(Window.partitionBy(*CONTEST_KEY))
            ).alias("projected_share"),
        )
    )


def _summarize_past_precincts(results: DataFrame) -> DataFrame:
    """Return the contest count and average votes per contest for each past election and precinct."""
    totals = (
        get_precinct_vote_rows(results)
        .groupBy(*CONTEST_PRECINCT_KEY)
        .agg(F.sum("option_votes").alias("votes"))
    )
    avg_votes = greatest(avg("votes"), lit(1))
    return totals.groupBy(*ELECTION_PRECINCT_KEY).agg(
        count("*").alias("contests"), avg_votes.alias("size")
    )


def _select_benchmarks(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Select each contest's `benchmark`: the most common of its precincts' largest past elections."""
    election_sizes = history.groupBy("election_id").agg(
        F.sum("contests").alias("extent")
    )
    precinct_elections = lookup(
        history, election_sizes, ["election_id"]
    ).withColumnRenamed("election_id", "benchmark")
    largest = keep_first_per_group(
        precinct_elections, ["precinct_id"], [desc("extent"), desc("benchmark")]
    )
    benchmark_counts = (
        lookup(reports, largest, ["precinct_id"], "inner")
        .groupBy(*CONTEST_KEY, "benchmark")
        .count()
    )
    return keep_first_per_group(
        benchmark_counts, CONTEST_KEY, [desc("count"), "benchmark"]
    ).drop("count")


def _with_historical_features(
    reports: DataFrame, history: DataFrame, results: DataFrame
) -> DataFrame:
    """Add each precinct's `size` and PCA scores (`x` and `y`) from the benchmark election."""
    benchmarks = materialize(_select_benchmarks(reports, history))
    benchmark_ids = benchmarks.selectExpr("benchmark as election_id")
    votes = get_precinct_vote_rows(results).select(*RESULT_KEY, "option_votes")
    pca_scores = axes(materialize(semi_join(votes, benchmark_ids)))
    features = history.join(pca_scores, ELECTION_PRECINCT_KEY, "left").selectExpr(
        "election_id as benchmark",
        "precinct_id",
        "size",
        "score_1 as x",
        "score_2 as y",
    )
    reports_with_benchmark = lookup(reports, benchmarks, CONTEST_KEY)
    return lookup(
        reports_with_benchmark, features, ["benchmark", "precinct_id"]
    ).fillna(0.0, ["x", "y"])


def _aggregate_by_contest(precincts: DataFrame) -> DataFrame:
    """Compute each contest's vote totals, early feature moments, and shift from early to outstanding precincts."""
    is_early = col("early")
    x = col("x")
    y = col("y")
    early_votes = when(is_early, col("precinct_votes"))
    late_size = when(~is_early, col("size"))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    def covariance(u: Column, v: Column) -> Column:
        return weighted_mean(u * v, early_votes) - weighted_mean(
            u, early_votes
        ) * weighted_mean(v, early_votes)

    size_ratio = coalesce(avg(late_size) / avg(when(is_early, col("size"))), lit(1))
    return precincts.groupBy(*CONTEST_KEY).agg(
        F.sum(early_votes).alias("early_votes"),
        F.sum("precinct_votes").alias("final_votes"),
        count_if(is_early).alias("early_precincts"),
        (count_if(~is_early) / count_if(is_early) * size_ratio).alias("still_to_come"),
        weighted_mean(x, early_votes).alias("mean_x"),
        weighted_mean(y, early_votes).alias("mean_y"),
        zeroifnull(weighted_mean(x, late_size) - weighted_mean(x, early_votes)).alias(
            "shift_x"
        ),
        zeroifnull(weighted_mean(y, late_size) - weighted_mean(y, early_votes)).alias(
            "shift_y"
        ),
        covariance(x, x).alias("xx"),
        covariance(x, y).alias("xy"),
        covariance(y, y).alias("yy"),
    )


def _aggregate_by_option(precincts: DataFrame) -> DataFrame:
    """Sum each option's final votes, early votes, and early votes weighted by each feature."""
    return (
        precincts.selectExpr("*", "inline(counts)")
        .groupBy(*CONTEST_OPTION_KEY)
        .agg(
            expr("sum(option_votes) as final"),
            expr("sum(if(early, option_votes, 0)) as early"),
            expr("sum(if(early, option_votes * x, 0)) as early_x"),
            expr("sum(if(early, option_votes * y, 0)) as early_y"),
        )
    )
