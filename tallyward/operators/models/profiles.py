"""Precinct profiles: vote shares across an election's ballot, stored as a sparse matrix in bounded-size shards.

Shares are mean-centred per option, so a missing share is an implicit zero. A regular election has one shard.
A skewed election has many, each with a `ballot` column holding the election-wide statistics for every option.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substr,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.operators.analysis.tallies import sum_option_votes, with_vote_share
from tallyward.operators.common.groups import hot_rows
from tallyward.operators.common.relational import fan_out, lookup
from tallyward.runtime import materialize
from tallyward.schemas import CONTEST_PRECINCT_KEY

# Minimum number of precincts needed for a meaningful fit.
MIN_PRECINCTS = 20
# Variance this small, relative to the sums it was computed from, is treated as rounding error.
EPSILON = 1e-12

_ROWS_PER_BATCH = 50_000
_SHARD_KEY = ["election_id", "shard"]
_BALLOT_SCHEMA = "array<struct<option string, mean double, precincts bigint>>"


def build_single_shards(vote_rows: DataFrame) -> DataFrame:
    """Build one shard per election, for elections that fit in a single task."""
    totals = sum_option_votes(fan_out(vote_rows, "election_id"), CONTEST_PRECINCT_KEY)
    shards = (
        with_vote_share(totals, CONTEST_PRECINCT_KEY)
        .groupBy("election_id")
        .agg(_collect_cells())
    )
    return shards.withColumn("ballot", lit(None).cast(_BALLOT_SCHEMA))


def build_split_shards(vote_rows: DataFrame) -> DataFrame:
    """Hash-partition elections of any size into shards."""
    cells_per_shard = max(hot_rows(vote_rows.sparkSession) // 4, 1)
    shard_counts = vote_rows.groupBy("election_id").agg(
        ceil(count("*") / cells_per_shard).alias("shards")
    )
    # Co-locate precincts whose ids differ only in the last two digits, since they share local contests.
    shard_id = expr(
        "pmod(xxhash64(left(precinct_id, length(precinct_id) - 2)), shards)"
    )
    shares = with_vote_share(
        sum_option_votes(vote_rows, CONTEST_PRECINCT_KEY), CONTEST_PRECINCT_KEY
    )
    sharded_shares = lookup(shares, shard_counts, ["election_id"]).withColumn(
        "shard", shard_id
    )
    shards = materialize(
        fan_out(sharded_shares, *_SHARD_KEY).groupBy(*_SHARD_KEY).agg(_collect_cells())
    )

    # Averaging identical shares can introduce rounding error, which would show up as spurious variance.
    mean_sql = "if(min(vote_share) = max(vote_share), min(vote_share), avg(vote_share))"
    ballots = (
        shards.select("election_id", inline("cells"))
        .groupBy("election_id", "option")
        .agg(
            expr(
                f"struct(option, {mean_sql} as mean, count(vote_share) as precincts) as entry"
            )
        )
        .groupBy("election_id")
        .agg(sort_array(collect_list("entry")).alias("ballot"))
    )
    return fan_out(lookup(shards, ballots, ["election_id"]), *_SHARD_KEY)


def split_option(column: str) -> Column:
    """Parse a key from a shard's `options` into a struct of contest_id and option_name."""
    contest_id = substring_index(column, " ", 1)
    option_name = substr(column, length(contest_id) + 2)
    return struct(
        contest_id.cast("bigint").alias("contest_id"), option_name.alias("option_name")
    )


def _collect_cells() -> Column:
    option_key = concat_ws(" ", "contest_id", "option_name").alias("option")
    return collect_list(struct("precinct_id", option_key, "vote_share")).alias("cells")


class Shard:
    """A shard inside a task: a row per precinct in order of precinct_id, and a column per option."""

    def __init__(self, row: pa.StructScalar) -> None:
        cells = row["cells"].values.sort()
        ballot = row["ballot"].values
        precinct_ids, options, shares = cells.flatten()
        encoded_ids = precinct_ids.dictionary_encode()
        shares = shares.to_numpy(zero_copy_only=False)
        self.precinct_ids = encoded_ids.dictionary
        self.options = (
            options.unique().sort() if ballot is None else ballot.field("option")
        )
        self.height, self.width = len(self.precinct_ids), len(self.options)

        has_share = ~np.isnan(shares)
        self.rows = encoded_ids.indices.to_numpy()[has_share].astype(np.intp)
        self.columns = (
            pc.index_in(options, self.options).to_numpy()[has_share].astype(np.intp)
        )
        if ballot is None:
            self.option_precincts = np.bincount(self.columns, minlength=self.width)
            means = self._column_means(shares[has_share])
        else:
            self.option_precincts = ballot.field("precincts").to_numpy()
            means = ballot.field("mean").to_numpy(zero_copy_only=False)
        self.values = shares[has_share] - means[self.columns]
        self.squared_lengths = np.bincount(self.rows, self.values**2, self.height)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with every precinct profile."""
        products = (self.values * vector[self.columns] for vector in vectors)
        return np.array(
            [np.bincount(self.rows, product, self.height) for product in products],
            float,
        )

    def combine(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the precinct profiles for each row of `weights`."""
        products = (self.values * weight[self.rows] for weight in weights)
        return np.array(
            [np.bincount(self.columns, product, self.width) for product in products],
            float,
        )

    def _column_means(self, shares: np.ndarray) -> np.ndarray:
        # Shift each column by one of its own values so that the mean of identical shares is exact.
        shift = np.zeros(self.width)
        shift[self.columns] = shares
        shifted_sums = np.bincount(
            self.columns, shares - shift[self.columns], self.width
        )
        return shift + shifted_sums / np.maximum(self.option_precincts, 1)


def map_shards(
    rows: DataFrame, func: Callable[[pa.StructScalar], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each row and concatenate its output tables (dicts of arrays), prepending election_id."""
    output_schema = StructType.fromDDL(f"election_id bigint, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for row in (row for batch in batches for row in batch.to_struct_array()):
            for columns in func(row):
                num_rows = len(next(iter(columns.values())))
                election_ids = np.full(num_rows, row["election_id"].as_py())
                buffer.append(
                    pa.record_batch(
                        {"election_id": election_ids, **columns}, arrow_schema
                    )
                )
                buffered_rows += num_rows
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return rows.mapInArrow(process_partition, output_schema)
