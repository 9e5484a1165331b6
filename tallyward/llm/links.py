"""Compute link counts and connected components from candidate blocks without materializing all linked pairs.

A similarity join partitions its distinct items into *blocks* of bounded size and lists the block pairs that
may contain a link. Each such *tile* is verified in one call, which returns only a link count and one spanning
forest edge per item. Any two items are compared in at most one tile, so the counts can be summed across tiles.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, least

from tallyward.operators.common.components import (
    find_min_reachable_nodes,
    with_component_aggregates,
)
from tallyward.operators.common.relational import fan_out, lookup, force_shuffle_join
from tallyward.runtime import materialize, stored

# Takes a tile and the row ranges of its two sides, which are equal when a block is compared with itself.
# Yields the row indices of linked pairs in batches of bounded size.
Verifier = Callable[[pa.Table, slice, slice], Iterable[tuple[np.ndarray, np.ndarray]]]


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return one row per non-null `fingerprint` with its minimum `id`, `copies` count and other columns."""
    payload = [
        first(name).alias(name)
        for name in items.columns
        if name not in ("id", "fingerprint")
    ]
    groups = items.filter("fingerprint is not null").groupBy("fingerprint")
    return stored(
        groups.agg(F.min("id").alias("id"), count("*").alias("copies"), *payload),
        "distinct",
    )


def verify_tiles(
    members: DataFrame, verifier: Verifier, order: str = "id"
) -> DataFrame:
    """Run `verifier` on each tile and return `id`, `n_links` and `root` for its linked items.

    `members` has one row per item and tile: `id`, `copies`, the item's `block`, the `partner` block and any
    columns `verifier` reads. Each side of a tile is sorted by `order`.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), (order, "ascending")])
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        left = slice(0, int(np.searchsorted(blocks, tile["low"][0].as_py(), "right")))
        right = slice(int(np.searchsorted(blocks, tile["high"][0].as_py())), len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for src, dst in verifier(tile, left, right):
            src, dst = src[src < dst], dst[src < dst]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = find_min_reachable_nodes(len(ids), roots[src], roots[dst])[roots]
        return pa.table({"id": ids, "n_links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    tiles = members.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    by_tile = fan_out(tiles, "low", "high").groupBy("low", "high")
    return materialize(
        by_tile.applyInArrow(summarize_tile, "id long, n_links long, root long")
    )


def summarize_cliques(members: DataFrame, clique_key: str) -> DataFrame:
    """Like `verify_tiles`, for rows of `id` and `copies` known to be fully linked within each `clique_key`."""
    totals = members.groupBy(clique_key).agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return lookup(members, totals, [clique_key], "inner").selectExpr(
        "id", "total - copies as n_links", "root"
    )


def summarize_links(
    items: DataFrame, distinct_items: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Return `id`, `n_links`, `component_id` and `kept` for all `items`. Exact duplicates count as linked."""
    link_counts = verified_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = with_component_aggregates(
        link_counts, "id", verified_links.select("id", "root"), component_id=F.min("id")
    )
    by_fingerprint = distinct_items.join(
        force_shuffle_join(components), "id", "left"
    ).selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(n_links, 0) as n_links",
        "coalesce(component_id, id) as component_id",
    )
    joined = lookup(
        items.select("id", "fingerprint"),
        by_fingerprint.filter("n_links > 0"),
        ["fingerprint"],
    )
    return joined.selectExpr(
        "id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(component_id, id) as component_id",
    ).withColumn("kept", col("id") == col("component_id"))
