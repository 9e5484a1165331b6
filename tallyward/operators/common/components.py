"""Connected components for graphs of any size, diameter and degree.

Each iteration splits the edges into bounded partitions, and each task contracts its local components to
single nodes. This repeats on the edges between those nodes until none remain. Representative nodes are
chosen by a hash that is reseeded per iteration, as in randomised contraction (Bögeholz, Brand and Todor, 2020),
so the number of iterations is logarithmic in the graph size, even for one long chain.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from tallyward.operators.common.relational import lookup, force_shuffle_join
from tallyward.runtime import materialize

# Each Python worker holds its whole partition in memory, and an executor runs one worker per core.
LINKS_PER_TASK = 400_000


def with_component_aggregates(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, **aggs: Column
) -> DataFrame:
    """Add the given aggregates to `nodes_df`, computed over each node's connected component."""
    labelled = materialize(
        with_component_label(nodes_df, node_col, edges_df, "_component")
    )
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    components = labelled.groupBy("_component").agg(*agg_exprs)
    return lookup(labelled, components, ["_component"], "inner").drop("_component")


def with_component_label(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, label_col: str
) -> DataFrame:
    """Add each node's component label to `nodes_df`. An isolated node forms its own component."""
    labels = force_shuffle_join(
        find_connected_components(edges_df).toDF(node_col, label_col)
    )
    return nodes_df.join(labels, node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `label` for each node in `edges_df`, an edge list with two columns of the same type.

    Two nodes share a label if and only if a path connects them. The label is one of the component's nodes.
    """
    edges_df = materialize(edges_df.toDF("a", "b").filter("a != b"))
    num_partitions = max(
        ceil(edges_df.count() / links_per_task),
        edges_df.sparkSession.sparkContext.defaultParallelism,
    )
    label_maps = []
    while num_partitions:
        roots = _contract(edges_df, num_partitions, seed=len(label_maps))
        label_maps.append(roots.filter("is_first").select("node", "label"))
        edges_df = (
            roots.filter("root != label")
            .selectExpr("root as a", "label as b")
            .distinct()
        )
        num_partitions = (
            0 if num_partitions == 1 else ceil(edges_df.count() / links_per_task)
        )

    labels = label_maps.pop()
    for prev_labels in reversed(label_maps):
        merged = lookup(
            prev_labels,
            labels.selectExpr("node as label", "label as merged_label"),
            ["label"],
        )
        labels = merged.select("node", coalesce("merged_label", "label").alias("label"))
    return labels


def find_min_reachable_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id reachable from each node in `range(num_nodes)`."""
    root = np.arange(num_nodes)
    while True:
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        if not is_unmerged.any():
            return root
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root


def _contract(edges_df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return one row per node and partition, with its local `root` and its top-ranked root overall as `label`."""
    node_type = edges_df.schema[0].dataType.simpleString()
    priority = {name: xxhash64(name, lit(seed)) for name in ("a", "b", "root")}
    ranked = edges_df.withColumns(
        {"a_priority": priority["a"], "b_priority": priority["b"]}
    )
    # Range partitioning co-locates nearby ids and spreads a high-degree node's edges across several tasks.
    range_keys = [F.expr("if(a_priority > b_priority, a, b)"), "a", "b"]
    partitioned = (
        ranked.repartitionByRange(num_partitions, *range_keys)
        if num_partitions > 1
        else ranked.repartition(1)
    )
    roots = partitioned.mapInArrow(
        _contract_slice, f"node {node_type}, root {node_type}"
    )
    node_window = Window.partitionBy("node").orderBy(priority["root"], "root")
    label_cols = {
        "label": first("root").over(node_window),
        "is_first": row_number().over(node_window) == 1,
    }
    return materialize(roots.withColumns(label_cols))


def _contract_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    root = find_min_reachable_nodes(
        len(nodes), *np.split(np.argsort(priority_order)[codes], 2)
    )
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})
