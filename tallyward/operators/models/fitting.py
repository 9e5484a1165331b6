"""Fit one model per election, for all elections in parallel.

Spark ML fits one model per call, and an archive has thousands of elections. Here, a regular election is
fitted within a single task. A skewed election is fitted iteratively by summing one vector of statistics per shard.
"""

import pickle
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size, struct

from tallyward.operators.analysis.tallies import get_precinct_vote_rows
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.relational import (
    MOST_BROADCAST_BYTES,
    broadcast_if,
    lookup,
)
from tallyward.operators.models.profiles import (
    Shard,
    map_shards,
    build_split_shards,
    build_single_shards,
)
from tallyward.runtime import materialize

_MODEL_STATE_SCHEMA = "settled boolean, probes binary, state binary"


class Model(Protocol):
    """A per-election model fitted from statistics summed over shards, so the fit is independent of sharding."""

    output_schema: str
    settled: bool
    # All the parameters a shard needs for the next iteration.
    probes: Any

    def __init__(self, width: int) -> None: ...

    @staticmethod
    def summarize(shard: Shard, probes: Any) -> np.ndarray:
        """Compute the shard's partial statistics for one iteration."""

    def update(self, stats: np.ndarray) -> None:
        """Update the model from the statistics summed over all shards."""

    def score(self, shard: Shard) -> dict[str, np.ndarray] | None:
        """Return the output columns for the shard's precincts, or None if the election has no valid fit."""


def fit_and_score(results: DataFrame, model_cls: type[Model]) -> DataFrame:
    """Fit a `model_cls` model to each election and score every precinct."""
    schema = f"precinct_id string, {model_cls.output_schema}"

    def fit_and_score_shard(row: pa.StructScalar) -> list[dict]:
        shard = Shard(row)
        return _score_shard(_fit_local(shard, model_cls), shard)

    def process_regular(rows: DataFrame) -> DataFrame:
        return map_shards(build_single_shards(rows), fit_and_score_shard, schema)

    def process_skewed(rows: DataFrame) -> DataFrame:
        shards = materialize(build_split_shards(rows))
        models = _fit_distributed(shards, model_cls)
        states = broadcast_if(
            _get_model_bytes(models) <= MOST_BROADCAST_BYTES,
            models.drop("settled", "probes"),
        )
        joined = lookup(shards, states, ["election_id"])
        return map_shards(
            joined,
            lambda row: _score_shard(_deserialize_model(row, model_cls), Shard(row)),
            schema,
        )

    return transform_with_skew_handling(
        get_precinct_vote_rows(results),
        ["election_id"],
        process_regular,
        process_skewed,
    )


def _fit_local(shard: Shard, model_cls: type[Model]) -> Model:
    model = model_cls(shard.width)
    while not model.settled:
        model.update(model_cls.summarize(shard, model.probes))
    return model


def _fit_distributed(shards: DataFrame, model_cls: type[Model]) -> DataFrame:
    """Fit one model per election across its shards. Each election stops iterating as soon as it converges.

    Models are broadcast while they are small enough, so an iteration shuffles only the partial sums.
    """

    def init_model(row: pa.StructScalar) -> list[dict]:
        return _serialize_model(model_cls(row["width"].as_py()))

    def summarize_shard(row: pa.StructScalar) -> list[dict]:
        stats = model_cls.summarize(Shard(row), pickle.loads(row["probes"].as_py()))
        # Omit zeros, but always keep the last entry to preserve the length of the summed vector.
        indices = np.union1d(np.flatnonzero(stats), len(stats) - 1)
        return [{"index": indices, "part": stats[indices]}]

    def update_model(row: pa.StructScalar) -> list[dict]:
        model = _deserialize_model(row, model_cls)
        indices, values = (
            column.to_numpy() for column in row["total"].values.flatten()
        )
        model.update(np.bincount(indices, values))
        return _serialize_model(model)

    widths = shards.select("election_id", size("ballot").alias("width")).distinct()
    pending = materialize(map_shards(widths, init_model, _MODEL_STATE_SCHEMA))
    converged = pending.limit(0)
    while size_bytes := _get_model_bytes(pending):
        pending = broadcast_if(size_bytes <= MOST_BROADCAST_BYTES, pending)
        shards_with_probes = lookup(
            shards, pending.select("election_id", "probes"), ["election_id"], "inner"
        )
        totals = (
            map_shards(shards_with_probes, summarize_shard, "index bigint, part double")
            .groupBy("election_id", "index")
            .agg(F.sum("part").alias("part"))
            .groupBy("election_id")
            .agg(collect_list(struct("index", "part")).alias("total"))
        )
        models = materialize(
            map_shards(
                pending.join(totals, "election_id"), update_model, _MODEL_STATE_SCHEMA
            )
        )
        converged = converged.union(models.filter("settled"))
        pending = models.filter("not settled")
    return converged


def _get_model_bytes(models: DataFrame) -> int:
    return models.selectExpr(
        "coalesce(sum(length(probes) + length(state)), 0)"
    ).first()[0]


def _score_shard(model: Model, shard: Shard) -> list[dict]:
    columns = model.score(shard)
    return [] if columns is None else [{"precinct_id": shard.precinct_ids, **columns}]


def _serialize_model(model: Model) -> list[dict]:
    probes, state = pickle.dumps(model.probes), pickle.dumps(vars(model))
    return [{"settled": [model.settled], "probes": [probes], "state": [state]}]


def _deserialize_model(row: pa.StructScalar, model_cls: type[Model]) -> Model:
    model = object.__new__(model_cls)
    vars(model).update(pickle.loads(row["state"].as_py()))
    return model
