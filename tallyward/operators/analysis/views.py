"""Standard summary views of the results table. The three views do not distinguish same-day elections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count, count_distinct, lit

from tallyward.operators.common.relational import choose_aggregation_partitions

MAPPING_KEY = [
    "year",
    "contest_id",
    "contest_name",
    "precinct_id",
    "ward",
    "precinct",
    "option_name",
]


def sort_nulls_last(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort `rows` by `columns` in ascending order, with nulls last."""
    return rows.orderBy(*map(asc_nulls_last, columns))


def election_summary(results: DataFrame) -> DataFrame:
    """Count distinct contest ids and precincts per election date."""
    summary = results.groupBy("year", "election_date").agg(
        count_distinct("contest_id").alias("contest_count"),
        count_distinct("precinct_id").alias("precinct_count"),
    )
    return sort_nulls_last(summary, "year", "election_date")


def contest_summary(results: DataFrame) -> DataFrame:
    """Count distinct precincts and sum precinct vote totals per contest.

    A precinct's total is repeated on each option's row, so a three-way contest with 25 votes reports 75. Use
    `tallies.compute_standings` for the actual votes cast.
    """
    summary = results.groupBy(
        "contest_id", "contest_name", "year", "election_date"
    ).agg(
        count_distinct("precinct_id").alias("precinct_count"),
        F.sum("total_votes").alias("total_votes"),
    )
    return sort_nulls_last(
        summary, "year", "contest_id", "election_date", "contest_name"
    )


def compute_mapping_totals(results: DataFrame) -> DataFrame:
    """Sum votes by year, contest, precinct and option. The output is unsorted."""
    return results.groupBy(*MAPPING_KEY).agg(
        F.sum("option_votes").alias("total_option_votes"),
        F.sum("total_votes").alias("precinct_total_votes"),
    )


def mapping_data(results: DataFrame) -> DataFrame:
    """Return `compute_mapping_totals` sorted by year, contest, precinct and option.

    Large inputs are range-partitioned by key first, so the aggregation and the sort share one shuffle.
    """
    sort_cols = ["year", "contest_id", "precinct_id", "option_name"]
    if (num_partitions := choose_aggregation_partitions(results)) > 1:
        other_cols = [column for column in MAPPING_KEY if column not in sort_cols]
        results = results.repartitionByRange(
            num_partitions, *map(asc_nulls_last, sort_cols + other_cols)
        )
    return sort_nulls_last(compute_mapping_totals(results), *sort_cols)


def compute_load_stats(results: DataFrame, **metrics: Column) -> DataFrame:
    """Return one row with counts of distinct elections, distinct contest ids and records, plus each metric's sum."""
    sums = [F.sum(value).alias(name) for name, value in metrics.items()]
    contests = results.groupBy("election_id", "contest_id").agg(
        count("*").alias("count"), *sums
    )
    return contests.agg(
        count_distinct("election_id").alias("elections"),
        count_distinct("contest_id").alias("contests"),
        coalesce(F.sum("count"), lit(0)).alias("records"),
        *[F.sum(name).alias(name) for name in metrics],
    )


def compute_id_ranges(results: DataFrame) -> DataFrame:
    """Return the row count, contest count, vote total and result id range for each election."""
    return results.groupBy("election_id").agg(
        count("*").alias("result_rows"),
        count_distinct("contest_id").alias("contest_count"),
        F.sum("option_votes").alias("option_votes"),
        F.min("result_id").alias("first_result_id"),
        F.max("result_id").alias("last_result_id"),
    )
