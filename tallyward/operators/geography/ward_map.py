"""Ward-level results for map views that are zoomed out too far to show precincts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyward.functions.numbers import share
from tallyward.functions.text import extract_ward
from tallyward.operators.analysis.tallies import (
    get_precinct_vote_rows,
    sum_option_votes,
    get_top_two,
)
from tallyward.operators.common.relational import lookup, force_shuffle_join
from tallyward.operators.geography.topology import dissolve_wards
from tallyward.operators.geography.vintages import (
    build_effective_periods,
    join_effective_boundary,
)
from tallyward.schemas import CONTEST_KEY

_WARD_KEY = ["valid_from_year", "ward"]


def compute_ward_winners(results: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute the winner per contest and ward, with the ward's geometry for the vintage of its precincts."""
    ward = extract_ward(col("precinct_id")).alias("ward")
    wards = boundaries.select("precinct_geometry_id", "valid_from_year", ward).filter(
        "ward is not null"
    )
    periods = build_effective_periods(boundaries).join(wards, "precinct_geometry_id")
    group_keys = [*CONTEST_KEY, *_WARD_KEY]
    totals = sum_option_votes(
        join_effective_boundary(
            get_precinct_vote_rows(results).drop("ward"), periods, "inner"
        ),
        group_keys,
    )
    return lookup(
        get_top_two(totals, group_keys),
        force_shuffle_join(dissolve_wards(boundaries)),
        _WARD_KEY,
    ).select(
        *group_keys,
        "winner",
        col("area_votes").alias("ward_votes"),
        share(expr("top_votes - second_votes"), "area_votes").alias("margin"),
        "geometry_wkt",
    )
