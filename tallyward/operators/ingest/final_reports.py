"""Convert each precinct's latest election-night report into rows of the results table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    exists,
    expr,
    inline,
    isnull,
    lit,
    regexp_substr,
    when,
    zeroifnull,
)

from tallyward.functions.arrays import array_sum
from tallyward.functions.numbers import share
from tallyward.functions.text import ID_DIGITS, PRECINCT_DIGITS
from tallyward.operators.analysis.reports import latest_reports, get_valid_reports
from tallyward.operators.analysis.tallies import is_vote
from tallyward.operators.ingest.contest_files import (
    attach_contest_name,
    attach_election,
)
from tallyward.schemas import BALLOTS, REGISTERED


def validate_final_reports(reports: DataFrame, elections: DataFrame) -> DataFrame:
    """Return the latest reports with catalog data, the vote sum as `total`, and any rejection `reason`."""
    votes = F.filter("counts", lambda count: is_vote(count.option_name)).option_votes
    counts_and_total = array_append("counts.option_votes", col("total"))
    has_overflow = exists(
        counts_and_total, lambda value: value.try_cast("int").isNull()
    )
    reason = when(isnull("catalogued"), "unknown_election").when(
        has_overflow, "overflow"
    )
    with_election = attach_election(
        latest_reports(get_valid_reports(reports)), elections
    )
    enriched = attach_contest_name(
        with_election.withColumn("race_key", col("contest_id").cast("string")),
        elections,
    )
    return enriched.withColumn("total", array_sum(votes, "bigint")).withColumn(
        "reason", reason
    )


def result_rows(accepted_reports: DataFrame) -> DataFrame:
    """Explode reports accepted by `validate_final_reports` into one row per count, without result_id.

    option_percent is relative to the report's total for votes, and to its registered voters for ballots.
    """
    numeric_id = regexp_substr(
        "precinct_id", lit(rf"\A[0-9]{{{ID_DIGITS},18}}\z")
    ).cast("bigint")
    registered = expr(
        f"get(filter(counts, c -> c.option_name = '{REGISTERED}'), 0).option_votes"
    )
    denominator = when(is_vote(), col("total")).when(
        col("option_name") == BALLOTS, registered
    )
    return accepted_reports.select(
        "*", numeric_id.alias("number"), inline("counts")
    ).withColumns(
        {
            "ward": expr(f"number div {10**PRECINCT_DIGITS}"),
            "precinct": col("number") % 10**PRECINCT_DIGITS,
            "total_votes": when(is_vote(), col("total")).otherwise(0),
            "option_percent": zeroifnull(share(100 * col("option_votes"), denominator)),
        }
    )
