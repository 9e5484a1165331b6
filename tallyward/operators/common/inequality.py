"""An inequality join whose cost scales with output size rather than quadratically with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyward.operators.common.relational import lookup, force_shuffle_join


def join_greater(
    left: DataFrame, right: DataFrame, value_cols: tuple[str, str], keys: list[str]
) -> DataFrame:
    """Join on `keys` where the left integer column in `value_cols` exceeds the right, returning each pair once.

    Rows outside their group's range from the right minimum to the left maximum cannot match and are filtered
    out first. The greater of two integers has a 1 at their most significant differing bit, so the remaining
    rows are equi-joined on that bit position and the higher-order bits.
    """
    left_col, right_col = value_cols
    combined = left.select(*keys, left_col).unionByName(
        right.select(*keys, right_col), allowMissingColumns=True
    )
    ranges = combined.groupBy(*keys).agg(
        F.min(right_col).alias("_least"), F.max(left_col).alias("_most")
    )

    def explode_bit_positions(rows: DataFrame, value_col: str, bit: int) -> DataFrame:
        in_range = expr(f"{value_col} between _least and _most")
        return (
            lookup(rows, ranges.filter("_least < _most"), keys, "inner", where=in_range)
            .selectExpr(
                "*", "explode(sequence(0, length(bin(_most - _least)) - 1)) as _place"
            )
            .filter(f"getbit({value_col} - _least, _place) = {bit}")
            .selectExpr(
                "* except (_least, _most)",
                f"shiftright({value_col} - _least, _place + 1) as _above",
            )
        )

    left_ones = explode_bit_positions(left, left_col, 1)
    right_zeros = explode_bit_positions(right, right_col, 0)
    return lookup(
        left_ones, force_shuffle_join(right_zeros), [*keys, "_place", "_above"], "inner"
    ).drop("_place", "_above")
