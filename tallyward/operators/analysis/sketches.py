"""Approximate summaries of the results that use bounded memory regardless of archive size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyward.functions.numbers import is_finite
from tallyward.operators.analysis.tallies import vote_rows
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_KEY, CONTEST_OPTION_KEY

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14
_SKETCHED_ENTITIES = ("precinct", "contest", "option")

# Minimum share of all votes for an option name to count as frequent.
FREQUENT_SHARE = 0.002


def yearly_sketches(results: DataFrame) -> DataFrame:
    """Return the record count and HyperLogLog sketches of precincts, contests and options for each year."""
    # Sketches ignore empty strings, which are valid values here, so add a prefix to each string.
    values = (
        concat(lit(":"), "precinct_id"),
        xxhash64(*CONTEST_KEY),
        concat(lit(":"), "option_name"),
    )
    sketches = [
        hll_sketch_agg(value, SKETCH_PRECISION).alias(f"{name}_sketch")
        for name, value in zip(_SKETCHED_ENTITIES, values)
    ]
    return results.groupBy("year").agg(count("*").alias("record_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year and overall, using only the output of `yearly_sketches`."""
    aggs = [coalesce(F.sum("record_count"), lit(0)).alias("record_count")]
    for name in _SKETCHED_ENTITIES:
        aggs.append(
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                f"{name}_estimate"
            )
        )
    yearly = (
        sketches.groupBy("year").agg(*aggs).selectExpr("'year' as period_level", "*")
    )
    overall = sketches.agg(*aggs).withColumn("period_level", lit("all"))
    return yearly.unionByName(overall, allowMissingColumns=True)


def estimate_share_quantiles(results: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the min, max and approximate 10th, 50th and 90th percentiles of each option's precinct percents.

    The relative rank error of each percentile is at most 1 / `accuracy`.
    """
    return (
        vote_rows(results)
        .filter((col("total_votes") > 0) & is_finite("option_percent"))
        .groupBy(*CONTEST_OPTION_KEY)
        .agg(
            count("*").alias("value_count"),
            F.min("option_percent").alias("min_percent"),
            percentile_approx("option_percent", [0.1, 0.5, 0.9], accuracy).alias(
                "cuts"
            ),
            F.max("option_percent").alias("max_percent"),
        )
        .selectExpr(
            *CONTEST_OPTION_KEY,
            "value_count",
            "min_percent",
            "cuts[0] as p10",
            "cuts[1] as p50",
            "cuts[2] as p90",
            "max_percent",
        )
    )


def find_frequent_options(
    results: DataFrame, min_share: float = FREQUENT_SHARE, num_counters: int = 10_000
) -> DataFrame:
    """Find the option names with at least `min_share` of all votes (approximate heavy hitters).

    Each task keeps a weighted Misra-Gries summary of up to `num_counters` names. The summaries are mergeable
    (Agarwal et al., 2012), so an estimate undercounts by at most 1 / `num_counters` of all votes and there
    are no false negatives.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"option_name": pa.string(), "votes": pa.int64()})
        summary, partition_votes = schema.empty_table(), 0
        for batch in batches:
            partition_votes += pc.sum(batch["votes"], min_count=0).as_py()
            combined = pa.concat_tables(
                [summary, pa.table(batch.columns, schema=schema)]
            )
            sums = combined.group_by("option_name", use_threads=False).aggregate(
                [("votes", "sum")]
            )
            votes = sums["votes_sum"].to_numpy()
            if len(votes) > num_counters:
                votes = (
                    votes - np.partition(votes, -num_counters - 1)[-num_counters - 1]
                )
            summary = pa.table([sums["option_name"], votes], schema=schema).filter(
                votes > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [partition_votes]], schema=schema)

    positive_votes = vote_rows(results).filter("option_votes > 0")
    weights = positive_votes.selectExpr("option_name", "bigint(option_votes) as votes")
    # The row with a null option_name holds its partition's exact vote total.
    summaries = materialize(
        weights.mapInArrow(summarize_partition, "option_name string, votes bigint")
    )
    total_votes = (
        summaries.filter("option_name is null").agg(F.sum("votes")).first()[0] or 0
    )
    return (
        summaries.filter("option_name is not null")
        .groupBy("option_name")
        .agg(F.sum("votes").alias("estimated_votes"))
        .filter(col("estimated_votes") >= (min_share - 1 / num_counters) * total_votes)
        .withColumn("all_votes", lit(total_votes).cast("bigint"))
    )
