"""Match runoffs to their first rounds and identify come-from-behind winners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, sort_array, struct, year

from tallyward.functions.text import parse_day
from tallyward.operators.analysis.tallies import (
    get_precinct_vote_rows,
    sum_option_votes,
    vote_rows,
)
from tallyward.operators.common.relational import lookup
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY, CONTEST_OPTION_KEY, CONTEST_PRECINCT_KEY

FIRST_ROUND_KEYS = [f"first_{column}" for column in CONTEST_KEY]
RUNOFF_KEYS = [f"runoff_{column}" for column in CONTEST_KEY]
PAIR_KEYS = [*FIRST_ROUND_KEYS, *RUNOFF_KEYS]


def _prefix_columns(rows: DataFrame, prefix: str, exclude: list[str]) -> DataFrame:
    """Add `prefix` to every column name except those in `exclude`."""
    return rows.toDF(
        *[
            column if column in exclude else f"{prefix}_{column}"
            for column in rows.columns
        ]
    )


def _summarize_dated_contests(results: DataFrame) -> DataFrame:
    """Return each contest's `name`, `day`, `year` and `options`, an array of (option_name, votes) sorted by name."""
    by_date = sum_option_votes(
        vote_rows(results), [*CONTEST_KEY, "contest_name", "election_date"]
    )
    option_totals = by_date.groupBy(*CONTEST_OPTION_KEY).agg(
        F.sum("votes").alias("votes"),
        F.max("contest_name").alias("name"),
        F.max(parse_day("election_date")).alias("day"),
    )
    contests = option_totals.groupBy(*CONTEST_KEY).agg(
        F.max("name").alias("name"),
        F.max("day").alias("day"),
        sort_array(collect_list(struct("option_name", "votes"))).alias("options"),
    )
    return contests.dropna().withColumn("year", year("day"))


def match_runoffs(results: DataFrame) -> DataFrame:
    """Pair each first round with its runoff, returning both contest keys, first_options and runoff_options.

    Thousands of towns elect a "Mayor" in the same year, so joining on name and year alone would pair them
    all. The join key therefore also includes the precinct and the runoff's first finalist.
    """
    contests = materialize(_summarize_dated_contests(results))
    race_key = ["name", "year", "finalist"]
    runoffs = contests.filter("size(options) = 2").withColumn(
        "finalist", expr("options[0].option_name")
    )
    first_rounds = contests.filter("size(options) > 2").withColumn(
        "finalist", explode("options.option_name")
    )
    precincts = get_precinct_vote_rows(results).select(*CONTEST_PRECINCT_KEY).distinct()

    def build_join_side(df: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
        matched = lookup(
            df.select(*CONTEST_KEY, *race_key),
            other.select(*race_key).distinct(),
            race_key,
            "left_semi",
        )
        return _prefix_columns(
            lookup(precincts, matched, CONTEST_KEY, "inner"),
            prefix,
            [*race_key, "precinct_id"],
        )

    left = build_join_side(first_rounds, runoffs, "first")
    right = build_join_side(runoffs, first_rounds, "runoff")
    pairs = left.join(right, [*race_key, "precinct_id"])
    details = contests.select(*CONTEST_KEY, "day", "options")
    return (
        pairs.select(*PAIR_KEYS)
        .distinct()
        .join(_prefix_columns(details, "first", []), FIRST_ROUND_KEYS)
        .join(_prefix_columns(details, "runoff", []), RUNOFF_KEYS)
        .filter("runoff_day > first_day")
        .filter(
            "array_contains(first_options.option_name, get(runoff_options, 1).option_name)"
        )
        .select(*PAIR_KEYS, "first_options", "runoff_options")
    )


def get_finalists(pairs: DataFrame) -> DataFrame:
    """Return each finalist's votes in both rounds, and whether they won after trailing in the first round."""
    finalists = pairs.selectExpr(
        *PAIR_KEYS,
        "map_from_entries(first_options) as opening",
        "inline(arrays_zip(runoff_options, reverse(runoff_options))) as (own, rival)",
    )
    had_trailed_sql = "opening[own.option_name] < opening[rival.option_name]"
    return finalists.selectExpr(
        *PAIR_KEYS,
        "own.option_name",
        "opening[own.option_name] as first_votes",
        "own.votes as runoff_votes",
        "own.votes > rival.votes as won",
        f"own.votes > rival.votes and {had_trailed_sql} as came_from_behind",
    )
