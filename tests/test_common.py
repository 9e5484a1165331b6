"""Tests for the common operators on skewed inputs, where one key has most of the rows."""

import random
import statistics
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit, spark_partition_id

from tallyward.operators.common import groups, numbering, relational
from tallyward.operators.common.components import find_connected_components
from tallyward.operators.common.inequality import join_greater
from tallyward.operators.common.relational import lookup
from tallyward.operators.geography.spatial import join_bounding_boxes
from tests.support.archives import assert_same_rows, group_rows, collect_tuples
from tests.support.geometry import components
from tests.support.jobs import get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Force multiple tasks and Arrow batches; Spark would otherwise use one of each for inputs this small."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with settings(spark, overrides):
        yield


def make_skewed_rows():
    rng = random.Random(1)
    return [
        (rng.choice([0] * 30 + [None, *range(40)]), rng.randint(0, 9), row_id)
        for row_id in range(400)
    ]


ROWS = make_skewed_rows()
GROUPS = group_rows(sorted(ROWS, key=lambda row: row[1:]), lambda row: row[0])


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "team int, value int, id int")


def test_row_numbers_and_prefix_sums_have_no_gaps(rows):
    order_by = ["value", "id"]
    sorted_rows = sorted(ROWS, key=lambda row: row[1:])
    numbered_rows = [(*row, number) for number, row in enumerate(sorted_rows, 10)]
    assert_same_rows(
        numbering.number_rows(rows, order_by, "number", start=10), numbered_rows
    )
    prefix_sums = accumulate((row[1] for row in sorted_rows), initial=0)
    expected = [(*row, total) for row, total in zip(sorted_rows, prefix_sums)]
    assert_same_rows(
        numbering.with_exclusive_prefix_sum(rows, order_by, "value", "total"), expected
    )


def test_ranks_and_medians_within_groups(rows):
    ranked_rows = [
        (*row, rank, len(group))
        for group in GROUPS.values()
        for rank, row in enumerate(group, 1)
    ]
    assert_same_rows(
        numbering.rank_within_groups(rows, ["team"], ["value", "id"], "rank", "size"),
        ranked_rows,
    )
    medians_df = numbering.with_median(rows, ["team"], "value", "id", "median").select(
        "team", "median"
    )
    assert dict(collect_tuples(medians_df)) == {
        team: statistics.median(row[1] for row in group)
        for team, group in GROUPS.items()
    }


def test_lag_returns_previous_row_in_regular_and_skewed_groups(rows, hot_above):
    hot_above(50)
    actual_df = numbering.with_lookback_columns(
        rows, ["team"], ["value", "id"], lambda w: {"before": lag("id").over(w)}
    )
    expected = [
        pair
        for group in GROUPS.values()
        for pair in pairwise([None, *(row[2] for row in group)])
    ]
    assert_same_rows(actual_df.select("before", "id"), expected)


def test_rolling_sum_spans_multiple_chunks(rows, hot_above):
    def rolling_sum(window):
        return {"total": F.sum("id").over(window.rowsBetween(-7, 0))}

    hot_above(5)
    actual_df = numbering.with_lookback_columns(
        rows, ["team"], ["value", "id"], rolling_sum, reach=7
    )
    expected = [
        (*row, sum(window_row[2] for window_row in group[:position][-8:]))
        for group in GROUPS.values()
        for position, row in enumerate(group, 1)
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("most_listed", [1000, 1])
def test_only_oversized_groups_get_skew_handling_regardless_of_hot_key_count(
    rows, hot_above, monkeypatch, most_listed
):
    def make_flag_transform(is_hot):
        return lambda df: df.withColumn("is_hot", lit(is_hot))

    def assert_hot_flags(threshold):
        actual_df = groups.transform_with_skew_handling(
            rows, ["team"], make_flag_transform(False), make_flag_transform(True)
        )
        assert_same_rows(
            actual_df, [(*row, len(GROUPS[row[0]]) > threshold) for row in ROWS]
        )

    monkeypatch.setattr(groups, "_MOST_LISTED", most_listed)
    assert_hot_flags(groups.DEFAULT_HOT_ROWS)
    hot_above(8)
    assert_hot_flags(8)


def test_map_whole_groups_never_splits_a_group_across_calls(rows):
    def count_by_team(table: pa.Table) -> pa.Table:
        return table.group_by("team").aggregate([("id", "count")])

    actual_df = groups.map_whole_groups(
        rows, ["team"], count_by_team, "team int, id_count bigint"
    )
    assert_same_rows(actual_df, [(team, len(group)) for team, group in GROUPS.items()])


def test_connected_components_of_long_path_star_and_pairs(spark):
    nodes = random.Random(2).sample(range(10_000), 900)
    edges = [*pairwise(nodes[:400]), *((nodes[400], leaf) for leaf in nodes[401:800])]
    edges += zip(nodes[800::2], nodes[801::2])
    labels_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=100
    )
    rows_by_label = group_rows(collect_tuples(labels_df), lambda row: row[1])
    expected = {frozenset(component) for component in components(nodes, edges).values()}
    actual = [sorted(node for node, _ in group) for group in rows_by_label.values()]
    assert sorted(actual) == sorted(map(sorted, expected))


def test_bounding_box_join_returns_each_intersecting_pair_once_for_all_sizes(spark):
    rng = random.Random(3)

    def make_random_box():
        x = rng.randint(-40, 40) / 8
        y = rng.randint(-40, 40) / 8
        size = rng.choice([0, 1e-6, 0.125, 1, 300])
        return x, y, x + size, y + size * rng.random()

    left_rows, right_rows = (
        [(box_id, box_id % 2, make_random_box()) for box_id in range(120)]
        for _ in range(2)
    )
    box_schema = "struct<min_x double, min_y double, max_x double, max_y double>"
    pairs_df = join_bounding_boxes(
        spark.createDataFrame(left_rows, f"one int, map int, box {box_schema}"),
        spark.createDataFrame(right_rows, f"two int, map int, other_box {box_schema}"),
        ("box", "other_box"),
        ["map"],
    )
    expected = [
        (left_id, right_id)
        for left_id, left_key, a in left_rows
        for right_id, right_key, b in right_rows
        if left_key == right_key
        and a[0] <= b[2]
        and b[0] <= a[2]
        and a[1] <= b[3]
        and b[1] <= a[3]
    ]
    assert_same_rows(pairs_df.select("one", "two"), expected)


def test_inequality_join_returns_each_matching_pair_once(rows):
    left_df = rows.selectExpr(
        "team", "id as one", "value * value * value - 100 as high"
    )
    right_df = rows.selectExpr(
        "team", "id as two", "if(value = 3, null, 25 * value - 100) as low"
    )
    expected = [
        (left_id, right_id)
        for (left_key, left_id, high), (right_key, right_id, low) in product(
            collect_tuples(left_df), collect_tuples(right_df)
        )
        if left_key == right_key and low is not None and high > low
    ]
    assert_same_rows(
        join_greater(left_df, right_df, ("high", "low"), ["team"]).select("one", "two"),
        expected,
    )


def test_selective_inequality_join_avoids_cartesian_product_on_large_group(spark):
    num_rows = 300_000
    left_df = spark.range(num_rows).selectExpr(
        "1 as team", "if(id = 0, 900, 5) as high"
    )
    right_df = spark.range(num_rows).selectExpr("1 as team", "if(id = 0, 0, 5) as low")
    assert (
        join_greater(left_df, right_df, ("high", "low"), ["team"]).count()
        == 2 * num_rows - 1
    )


def test_lookup_supports_aqe_skew_join(spark):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    facts_df = ids_df.selectExpr("if(id % 3 = 0, id, 0) as key", "hash(id) as x")
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, cluster_like_conf):
        joined_df = lookup(
            facts_df, facts_df.groupBy("key").agg(count("*").alias("size")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("most_keys", "is_broadcast"), [(2, True), (1, False)])
def test_semi_join_broadcasts_keys_only_within_threshold(
    spark, rows, monkeypatch, most_keys, is_broadcast
):
    monkeypatch.setattr(relational, "MOST_BROADCAST_KEYS", most_keys)
    actual_df = relational.semi_join(
        rows, spark.createDataFrame([(0,), (0,), (None,)], "team int")
    )
    assert ("Broadcast" in get_physical_plan(actual_df)) == is_broadcast
    assert_same_rows(actual_df, GROUPS[0] + GROUPS[None])


def test_removes_duplicates_within_and_across_batches(rows):
    deduplicated_df = groups.drop_copies(
        rows.selectExpr("value", "array(value, null) as payload"), "value"
    )
    assert_same_rows(deduplicated_df, [(value, [value, None]) for value in range(10)])


def test_repartitions_only_scans_with_few_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism

    def build_scan(num_files):
        spark.range(5000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        return relational.spread(spark.read.parquet(f"{tmp_path}/{num_files}"), "id")

    # Spark plans several tasks for the single file, even though all of its rows are in one row group.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert (
            build_scan(1).select(spark_partition_id()).distinct().count() == parallelism
        )
        assert "Exchange" not in get_physical_plan(build_scan(parallelism))


def test_large_splittable_file_keeps_its_parallelism(spark, out):
    spark.range(50_000, numPartitions=1).write.option(
        "parquet.block.size", 10_000
    ).parquet(out)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        scan_df = relational.spread(spark.read.parquet(out), "id")
        num_partitions = scan_df.select(spark_partition_id()).distinct().count()
    assert num_partitions > 3 * spark.sparkContext.defaultParallelism
