"""Boundary vintages: effective periods, point-in-time joins and coverage of the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    ltrim,
    nvl,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.text import ZERO_ID
from tallyward.operators.analysis.tallies import is_vote
from tallyward.operators.analysis.views import (
    MAPPING_KEY,
    sort_nulls_last,
    compute_mapping_totals,
)
from tallyward.operators.common.groups import transform_with_skew_handling
from tallyward.operators.common.relational import (
    computed_once,
    top_n_per_group,
    lookup,
    force_shuffle_join,
)
from tallyward.operators.geography.spatial import parse_shapes

_OPEN_END_YEAR = 2**31 - 1
_IS_EFFECTIVE = "first_year <= year and year <= last_year"
_RANGE_KEY = ["precinct_id", "first_year", "last_year"]


def _normalize_year_ranges(boundaries: DataFrame) -> DataFrame:
    """Convert validity years to closed ranges, dropping boundaries whose range is empty."""
    return boundaries.selectExpr(
        "precinct_geometry_id",
        "precinct_id",
        "bigint(valid_from_year) as first_year",
        f"coalesce(valid_to_year, {_OPEN_END_YEAR}L) as last_year",
    ).filter("first_year <= last_year")


def build_effective_periods(boundaries: DataFrame) -> DataFrame:
    """Split each precinct's years into non-overlapping periods with the effective precinct_geometry_id.

    Where stored ranges overlap, the highest id takes precedence. Identical ranges are deduplicated first, so
    a precinct's list has one entry per distinct range regardless of how often its id is repeated.
    """
    ranges = (
        _normalize_year_ranges(boundaries)
        .groupBy(*_RANGE_KEY)
        .agg(F.max("precinct_geometry_id").alias("id"))
        .groupBy("precinct_id")
        .agg(collect_list(struct("id", "first_year", "last_year")).alias("ranges"))
    )
    breakpoints_expr = "sort_array(array_union(ranges.first_year, transform(ranges.last_year, year -> year + 1)))"
    periods_expr = """
        inline(transform(slice(cuts, 2, size(cuts)), (next_cut, i) -> struct(
            cuts[i] as first_year,
            next_cut - 1 as last_year,
            array_max(filter(ranges, r -> r.first_year <= cuts[i] and cuts[i] <= r.last_year)).id
                as precinct_geometry_id)))"""
    return (
        computed_once(ranges, cuts=expr(breakpoints_expr))
        .selectExpr("precinct_id", periods_expr)
        .filter("precinct_geometry_id is not null")
    )


def join_effective_boundary(
    rows: DataFrame, periods: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows to `build_effective_periods` output by precinct_id and year. Each row matches at most once."""
    return lookup(rows, periods, ["precinct_id"], how, expr(_IS_EFFECTIVE)).drop(
        "first_year", "last_year"
    )


def results_with_geometry(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Sum votes per precinct and option, and left join the boundary effective in their year.

    One shuffle by precinct serves both the aggregation and the join, and geometries are never shuffled with
    the votes. Skewed precinct ids are aggregated first so that their join can be split. If the null id is
    skewed, its rows match nothing and are salted with a hash so that they do not all land in one task.
    """
    geometries = boundaries.select(
        "precinct_geometry_id", "valid_from_year", "geometry_wkt"
    )
    periods = build_effective_periods(boundaries).join(
        force_shuffle_join(geometries), "precinct_geometry_id"
    )
    periods = periods.withColumnRenamed("precinct_id", "lane")

    def transform_regular(rows: DataFrame) -> DataFrame:
        totals = compute_mapping_totals(rows.repartition("precinct_id"))
        return totals.join(
            force_shuffle_join(periods),
            expr(f"precinct_id = lane and {_IS_EFFECTIVE}"),
            "left",
        )

    def transform_skewed(rows: DataFrame) -> DataFrame:
        join_key = nvl("precinct_id", F.hex(xxhash64(*MAPPING_KEY)))
        join_condition = expr(f"precinct_id is not null and {_IS_EFFECTIVE}")
        return lookup(
            compute_mapping_totals(rows).withColumn("lane", join_key),
            periods,
            ["lane"],
            where=join_condition,
        )

    return transform_with_skew_handling(
        results, ["precinct_id"], transform_regular, transform_skewed
    ).drop("lane", "first_year", "last_year")


def compute_boundary_coverage(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count result precincts, mapped precincts, unmapped votes and unused boundaries per year."""
    periods = build_effective_periods(boundaries)
    yearly_coverage = (
        join_effective_boundary(_sum_votes_by_year_and_precinct(results), periods)
        .groupBy("year")
        .agg(
            count("precinct_id").alias("result_precincts"),
            count("precinct_geometry_id").alias("mapped_precincts"),
            expr("sum(if(precinct_geometry_id is null, votes, 0))").alias(
                "unmapped_votes"
            ),
        )
    )
    # One entry per distinct year range, regardless of the number of precincts.
    period_counts = (
        periods.groupBy("first_year", "last_year")
        .count()
        .agg(collect_list(struct("*")))
    )
    effective_count_expr = """
        aggregate(sizes, 0L, (n, p) -> n + if(p.first_year <= year and year <= p.last_year, p.count, 0))"""
    return (
        yearly_coverage.withColumn("sizes", period_counts.scalar())
        .withColumn(
            "unused_boundaries", expr(f"{effective_count_expr} - mapped_precincts")
        )
        .drop("sizes")
    )


def find_unmapped_precincts(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find each year's precinct ids that have no usable geometry, with their votes and the likely `cause`."""
    votes = _sum_votes_by_year_and_precinct(results.filter("precinct_id is not null"))
    precincts = join_effective_boundary(votes, build_effective_periods(boundaries))
    parseable = parse_shapes(boundaries).select("precinct_id", "precinct_geometry_id")
    unmapped = lookup(precincts, parseable, parseable.columns, "left_anti")
    unmapped = unmapped.withColumnRenamed("precinct_geometry_id", "shapeless_id")
    known_ids = boundaries.selectExpr("precinct_id", "true as known").distinct()
    flagged = lookup(unmapped, known_ids, ["precinct_id"])

    unpadded_id = ltrim("precinct_id", lit("0"))
    rematched = join_effective_boundary(
        flagged.withColumns(
            {"stored_id": col("precinct_id"), "precinct_id": unpadded_id}
        ),
        build_effective_periods(boundaries.withColumn("precinct_id", unpadded_id)),
    )
    cause_expr = """
        case when year is null then 'no_year'
             when shapeless_id is not null then 'no_shape'
             when precinct_geometry_id is not null then 'leading_zeros'
             when known then 'other_years'
             else 'unknown_id' end as cause"""
    likely_id_expr = (
        "coalesce(shapeless_id, precinct_geometry_id) as likely_geometry_id"
    )
    return rematched.selectExpr(
        "year", "stored_id as precinct_id", "votes", cause_expr, likely_id_expr
    )


def _sum_votes_by_year_and_precinct(results: DataFrame) -> DataFrame:
    votes = F.sum(when(is_vote(), col("option_votes")).otherwise(0))
    return results.groupBy("year", "precinct_id").agg(votes.alias("votes"))


def compute_contest_coverage(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count rows, votes, precincts and precincts with a boundary per contest."""
    contest_columns = ["election_id", "contest_id", "year", "contest_name"]
    precincts = results.groupBy(*contest_columns, "precinct_id").agg(
        count("*").alias("rows"),
        F.sum("option_votes").alias("votes"),
        F.min("result_id").alias("first_id"),
    )
    return (
        join_effective_boundary(precincts, build_effective_periods(boundaries))
        .groupBy(*contest_columns)
        .agg(
            F.sum("rows").alias("result_rows"),
            F.sum("votes").alias("option_votes"),
            F.min("first_id").alias("first_result_id"),
            count("precinct_id").alias("precinct_count"),
            count("precinct_geometry_id").alias("mapped_precincts"),
        )
    )


def count_boundaries_by_vintage(boundaries: DataFrame) -> DataFrame:
    """Count rows per validity range, and how many of them still have the all-zero id."""
    year_range = expr(
        "concat(valid_from_year, '-', coalesce(string(valid_to_year), 'present'))"
    )
    counts = boundaries.groupBy("valid_from_year", "valid_to_year").agg(
        year_range.alias("year_range"),
        count("*").alias("precinct_count"),
        count_if(col("precinct_id") == ZERO_ID).alias("zero_id_count"),
    )
    return sort_nulls_last(counts, "valid_from_year", "valid_to_year")


def get_vintage_years(rows: DataFrame) -> list[int]:
    """Return the sorted distinct valid_from_year values, one per redistricting."""
    return sorted(
        year for (year,) in rows.select("valid_from_year").distinct().collect()
    )


def get_stored_ids(boundaries: DataFrame, vintages: Sequence[int]) -> DataFrame:
    """Return the ids already stored for `vintages`, reading only those partitions of the table."""
    return boundaries.filter(col("valid_from_year").isin(list(vintages))).select(
        "valid_from_year", "precinct_geometry_id", "precinct_id"
    )


def sample_ids(ids: DataFrame, per_vintage: int) -> DataFrame:
    """Return the first `get_stored_ids` rows per vintage, with sample_no and the vintage's stored_rows count."""
    counts = ids.groupBy("valid_from_year").agg(count("*").alias("stored_rows"))
    sample = top_n_per_group(
        ids, ["valid_from_year"], ["precinct_geometry_id"], per_vintage, "sample_no"
    )
    return sample.join(counts, "valid_from_year")


def find_range_conflicts(boundaries: DataFrame) -> DataFrame:
    """Find rows whose validity range overlaps that of another row for the same precinct.

    Compares distinct ranges instead of rows, keeping each range's row count and two lowest ids, so an id
    that is repeated a million times costs no more than one that is repeated twice.
    """
    rows = _normalize_year_ranges(boundaries)
    counts = rows.groupBy(*_RANGE_KEY).count()
    lowest_ids = top_n_per_group(
        rows, _RANGE_KEY, ["precinct_geometry_id"], 2, "rank"
    ).join(counts, _RANGE_KEY)
    range_struct = "struct(precinct_geometry_id as id, first_year, last_year, if(rank = 1, count, 0) as rows)"
    precinct_ranges = lowest_ids.groupBy("precinct_id").agg(
        collect_list(expr(range_struct)).alias("ranges")
    )
    overlapping = expr(
        "filter(ranges, r -> r.first_year <= last_year and first_year <= r.last_year)"
    )
    return (
        computed_once(
            lookup(rows, precinct_ranges, ["precinct_id"], "inner"),
            overlapping=overlapping,
        )
        .selectExpr(
            "precinct_geometry_id",
            "precinct_id",
            "int(first_year) as valid_from_year",
            "aggregate(overlapping.rows, -1L, (n, rows) -> n + rows) as conflict_count",
            "array_min(array_remove(overlapping.id, precinct_geometry_id)) as first_conflict_id",
        )
        .filter("conflict_count > 0")
    )
