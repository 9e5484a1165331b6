"""Cluster each election's precincts into voting blocs using k-means on vote shares across the whole ballot."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tallyward.operators.common.relational import lookup
from tallyward.operators.models.fitting import fit_and_score
from tallyward.operators.models.profiles import MIN_PRECINCTS, EPSILON, Shard
from tallyward.runtime import materialize

NUM_CLUSTERS = 4
# A fit converges once at most this fraction of precincts would be reassigned, regardless of election size.
REASSIGNMENT_TOLERANCE = 0.005

# Histogram bins per unit of vote share, used to choose the initial clusters. The bin edges are irrational
# so that no share falls exactly on an edge.
_QUANTIZATION_STEPS = 2003


def blocs(results: DataFrame) -> DataFrame:
    """Each precinct's bloc in its election, numbered by least precinct_id, and its distance from the bloc."""
    labelled = materialize(fit_and_score(results, _KMeans))
    bloc_numbers = (
        labelled.groupBy("election_id", "label")
        .agg(F.min("precinct_id").alias("least_id"))
        .withColumn(
            "bloc",
            row_number().over(Window.partitionBy("election_id").orderBy("least_id")),
        )
    )
    assignments = lookup(labelled, bloc_numbers, ["election_id", "label"])
    return assignments.select("election_id", "precinct_id", "bloc", "distance")


class _KMeans:
    """Lloyd's algorithm, initialized from the quartiles of the highest-variance vote share.

    The first three iterations find that share, its quartiles and the initial centroids. After that, each
    precinct is assigned to the nearest of `centres`, and `means` holds the resulting clusters' mean profiles.
    """

    output_schema = "label int, distance double"

    def __init__(self, width: int) -> None:
        self.probes = ("variances",)
        self.settled = False
        self.spread = np.inf

    @staticmethod
    def summarize(shard: Shard, probes: tuple) -> np.ndarray:
        match probes:
            case ("variances",):
                return np.bincount(shard.columns, shard.values**2, shard.width)
            case ("quartiles", option):
                return np.bincount(
                    _quantize_shares(shard, option),
                    minlength=2 * _QUANTIZATION_STEPS + 1,
                ).astype(float)
            case ("groups", option, quartiles):
                return _compute_cluster_sums(
                    shard, np.searchsorted(quartiles, _quantize_shares(shard, option))
                ).ravel()
            case ("blocs", centroids):
                labels, next_labels = (
                    _squared_distances(shard, centroids)
                    .reshape(2, NUM_CLUSTERS, -1)
                    .argmin(1)
                )
                return np.append(
                    _compute_cluster_sums(shard, next_labels),
                    np.count_nonzero(labels != next_labels),
                )

    def update(self, stats: np.ndarray) -> None:
        match self.probes:
            case ("variances",):
                # Both options in a two-way contest have equal variance; don't let rounding error break the tie.
                self.probes = (
                    "quartiles",
                    np.argmax(stats >= stats.max() * (1 - 1e-9)),
                )
            case ("quartiles", option):
                quartiles = np.searchsorted(
                    np.cumsum(stats),
                    stats.sum() * np.arange(1, NUM_CLUSTERS) / NUM_CLUSTERS,
                )
                self.probes = ("groups", option, quartiles)
            case ("groups", *_):
                cluster_sums = stats.reshape(NUM_CLUSTERS, -1)
                self.means = cluster_sums[:, 2:] / np.maximum(cluster_sums[:, :1], 1)
                self.probes = ("blocs", np.vstack([self.means, self.means]))
            case ("blocs", _):
                self._move_centres(stats)
                self.probes = ("blocs", np.vstack([self.centres, self.means]))

    def _move_centres(self, stats: np.ndarray) -> None:
        cluster_sums = stats[:-1].reshape(NUM_CLUSTERS, -1)
        reassigned = stats[-1]
        sizes = cluster_sums[:, 0]
        sum_squares = cluster_sums[:, 1]
        means = cluster_sums[:, 2:] / np.maximum(sizes, 1)[:, None]
        sse = sum_squares - sizes * (means**2).sum(1)
        # `spread`, the total sum of squared errors (SSE), is infinite while `means` is only an initial estimate.
        if self.spread < np.inf and (
            reassigned <= REASSIGNMENT_TOLERANCE * sizes.sum()
            or sse.sum() >= self.spread
        ):
            self.settled = True
            return
        self.centres, self.means, self.sizes, self.spread = (
            self.means,
            means,
            sizes,
            sse.sum(),
        )
        if sizes.min() == 0 and sse.max() > EPSILON * sum_squares.sum():
            self._split_into_empty_bloc(sse)

    def score(self, shard: Shard) -> dict[str, np.ndarray] | None:
        if self.sizes.min() == 0 or self.sizes.sum() < MIN_PRECINCTS:
            return None
        labels = _squared_distances(shard, self.centres).argmin(0)
        sq_distances = _squared_distances(shard, self.means)[
            labels, np.arange(shard.height)
        ]
        sq_distances[sq_distances <= EPSILON * shard.squared_lengths] = 0
        return {"label": labels, "distance": np.sqrt(sq_distances)}

    def _split_into_empty_bloc(self, sse: np.ndarray) -> None:
        split_cluster = sse.argmax()
        width = self.means.shape[1]
        radius = np.sqrt(sse[split_cluster] / self.sizes[split_cluster] / width)
        jitter = np.random.default_rng(0).normal(0, radius / 100, width)
        self.means[[split_cluster, self.sizes.argmin()]] = self.means[split_cluster] + [
            jitter,
            -jitter,
        ]
        self.spread = np.inf


def _quantize_shares(shard: Shard, option: int) -> np.ndarray:
    """Quantize each precinct's centred share of one option to a bin from 0 to `2 * _QUANTIZATION_STEPS`."""
    share = shard.project(np.eye(1, shard.width, option))[0].clip(-1, 1)
    return np.floor((share + 1) * _QUANTIZATION_STEPS + 1 / np.pi).astype(int)


def _squared_distances(shard: Shard, centroids: np.ndarray) -> np.ndarray:
    return (
        shard.squared_lengths
        - 2 * shard.project(centroids)
        + (centroids**2).sum(1)[:, None]
    )


def _compute_cluster_sums(shard: Shard, labels: np.ndarray) -> np.ndarray:
    """Return one row per cluster with its size, sum of squared profile norms, and sum of profiles."""
    membership = labels == np.arange(NUM_CLUSTERS)[:, None]
    return np.column_stack(
        [
            membership.sum(1),
            membership @ shard.squared_lengths,
            shard.combine(membership),
        ]
    )
