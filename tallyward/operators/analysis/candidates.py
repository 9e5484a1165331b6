"""Candidate analysis across elections: history, vote share swings and clustering of name variants."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    lag,
    lower,
    regexp_replace,
    sha2,
    split,
    trim,
    unhex,
)

from tallyward.functions.text import parse_day
from tallyward.operators.analysis.tallies import (
    get_precinct_vote_rows,
    sum_option_votes,
    sum_precinct_option_votes,
    vote_rows,
    with_ranks,
    with_vote_share,
)
from tallyward.operators.common.components import with_component_aggregates
from tallyward.operators.common.numbering import with_lookback_columns
from tallyward.operators.common.relational import computed_once, fan_out, lookup
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY

NON_CANDIDATE_OPTIONS = ["", "yes", "no", "write-in"]


def summarize_candidate_history(results: DataFrame) -> DataFrame:
    """Aggregate contests, wins, votes and first and last year per candidate, ignoring name case and spacing."""
    year_aggs = [F.min("year").alias("first_year"), F.max("year").alias("last_year")]
    summary_aggs = [
        F.sum("votes").alias("votes"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    candidate = regexp_replace(trim(lower("option_name")), " +", " ").alias("candidate")
    candidate_totals = (
        sum_option_votes(vote_rows(results), CONTEST_KEY, *year_aggs)
        .groupBy(*CONTEST_KEY, candidate)
        .agg(*summary_aggs)
    )
    return (
        with_ranks(candidate_totals, CONTEST_KEY)
        .filter(~col("candidate").isin(NON_CANDIDATE_OPTIONS))
        .groupBy("candidate")
        .agg(
            count("*").alias("contest_count"),
            count_if("is_winner").alias("win_count"),
            *summary_aggs,
        )
    )


def compute_swings(results: DataFrame) -> DataFrame:
    """Compute each candidate's change in precinct vote share since their previous run for the same office."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_election_id": lag("election_id").over(window),
            "previous_share": lag("vote_share").over(window),
        }

    group_keys = [*CONTEST_KEY, "contest_name", "election_day", "precinct_id"]
    precinct_votes = get_precinct_vote_rows(results).filter("contest_name is not null")
    dated_votes = computed_once(
        precinct_votes, election_day=parse_day("election_date")
    ).filter("election_day is not null")
    totals = sum_precinct_option_votes(
        dated_votes, group_keys, counted_in=precinct_votes
    )
    shares = (
        with_vote_share(totals, group_keys)
        .filter("vote_share is not null")
        .drop("votes")
    )
    partition_keys = ["precinct_id", "contest_name", "option_name"]
    lagged_shares = with_lookback_columns(
        shares,
        partition_keys,
        ["election_day", *CONTEST_KEY],
        build_lag_columns,
        sized_by=precinct_votes.select("precinct_id"),
    )
    swing = expr("vote_share - previous_share")
    return lagged_shares.filter("previous_election_id is not null").withColumn(
        "swing", swing
    )


def normalize_candidate_name(name: Column | str) -> Column:
    """Lowercase a name and remove initials and quoted nicknames."""
    ignored_token_pattern = r"""(?s)\A(?:\z|['"]|.\.\z)"""
    tokens = split(lower(name), " ")
    return array_join(
        F.filter(tokens, lambda token: ~token.rlike(ignored_token_pattern)), " "
    )


def _build_blocking_keys(normalized_names: DataFrame) -> DataFrame:
    """Build blocking keys for each normalized name (`core`): a prefix and suffix at most one character apart.

    Two names share a key (`pattern`) if and only if their edit distance is at most one. A key therefore has
    at most one name per omitted character, and only shared keys and each name's own key are needed. Long keys
    are replaced by their hash, since the total size of a name's keys would otherwise be quadratic in its length.
    """
    pattern_expr = "if(octet_length(text) > 64, sha2(text, 256), text)"
    return (
        fan_out(normalized_names, "core")
        .selectExpr("*", "explode(sequence(0, length(core))) as cut")
        .selectExpr(
            "*", "explode(sequence(cut, least(cut + 1, length(core)))) as resume"
        )
        .selectExpr(
            "*", "concat(cut, ' ', left(core, cut), substr(core, resume + 1)) as text"
        )
        .selectExpr(
            "core_id", "cut = length(core) as is_own", f"{pattern_expr} as pattern"
        )
        .withColumn("sharers", count("*").over(Window.partitionBy("pattern")))
        .filter("sharers > 1 or is_own")
    )


def cluster_names(results: DataFrame) -> DataFrame:
    """Cluster names that share a ward and whose normalized forms are within an edit distance of one.

    Avoids pairwise comparison by linking every name in a (ward, pattern) block to the block's minimum name.
    """
    name_wards = materialize(
        vote_rows(results).select("option_name", "ward").distinct()
    )
    names = name_wards.select("option_name").distinct()
    normalized_names = computed_once(
        names, core=normalize_candidate_name("option_name")
    ).filter("contains(core, ' ')")
    normalized_names = normalized_names.withColumn("core_id", unhex(sha2("core", 256)))
    patterns = lookup(
        normalized_names,
        _build_blocking_keys(normalized_names.drop("option_name").distinct()),
        ["core_id"],
        "inner",
    )

    block_keys = ["ward", "pattern"]
    ward_patterns = lookup(
        name_wards.filter("ward is not null"), patterns, ["option_name"], "inner"
    )
    members = materialize(ward_patterns.select(*block_keys, "option_name"))
    block_stats = members.groupBy(*block_keys).agg(
        F.min("option_name").alias("least_name"), count("*").alias("names")
    )
    edges = lookup(
        members, block_stats.filter("names > 1"), block_keys, "inner"
    ).select("option_name", "least_name")
    return with_component_aggregates(
        names,
        "option_name",
        edges.distinct(),
        cluster_name=F.min("option_name"),
        cluster_size=count("*"),
    )
