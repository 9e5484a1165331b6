"""Emit incoming reports together with their precinct's report history from Spark's state store.

Each batch reads only the history of the precincts it contains. State is bounded per precinct: one that exceeds
the limit is flagged `is_crowded`, its stored reports are emitted and evicted, and no further ones are stored.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    from_json,
    inline,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tallyward.operators.common.groups import hot_rows
from tallyward.schemas import ELECTION_PRECINCT_KEY

MAX_REPORTS_IN_STATE = 1000


def with_history(reports_df: DataFrame) -> DataFrame:
    """Return the reports of a deduplicated stream (`is_new`) along with their precincts' earlier reports.

    The caller must persist rows flagged `is_crowded`, because later batches will not emit them again.
    """
    max_reports = min(MAX_REPORTS_IN_STATE, hot_rows(reports_df.sparkSession))

    def salt_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a `lane` salt. Only lane 0 is stateful; a hot key sends it just enough rows to exceed the limit."""
        if batches := list(batches):
            table = pa.Table.from_batches(batches).sort_by("report_id")
            row_number = (
                table.select(["precinct"]).to_pandas().groupby("precinct").cumcount()
            )
            yield from table.append_column(
                "lane", pa.array(row_number // (max_reports + 1))
            ).to_batches()

    def update_history(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        history, count = state.getOption or ("", 0)
        is_overflow, buffer = key[1] > 0, []
        for pdf in batches:
            count += len(pdf)
            buffer += pdf["report"].tolist()
            if is_overflow or count > max_reports:
                yield _build_output(buffer, history, is_crowded=True)
                history, buffer = "", []
        if buffer:
            yield _build_output(buffer, history, is_crowded=False)
        if not is_overflow:
            state.update((",".join(filter(None, [history, *buffer])), count))

    micros_df = reports_df.withColumn("reported_at", unix_micros("reported_at"))
    serialized_df = micros_df.select(
        xxhash64(*ELECTION_PRECINCT_KEY).alias("precinct"),
        "report_id",
        to_json(struct("*")).alias("report"),
    )
    salted_df = serialized_df.mapInArrow(
        salt_hot_keys, "precinct bigint, report_id bigint, report string, lane bigint"
    )
    history_df = salted_df.groupBy("precinct", "lane").applyInPandasWithState(
        update_history,
        "new string, earlier string, is_crowded boolean",
        "reports string, count bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return (
        history_df.selectExpr(
            "is_crowded", "stack(2, true, new, false, earlier) as (is_new, reports)"
        )
        .select(
            inline(from_json("reports", ArrayType(micros_df.schema))),
            "is_new",
            "is_crowded",
        )
        .withColumn("reported_at", timestamp_micros("reported_at"))
    )


def _build_output(
    new_reports: list[str], history: str, is_crowded: bool
) -> pd.DataFrame:
    row = {
        "new": f"[{','.join(new_reports)}]",
        "earlier": f"[{history}]",
        "is_crowded": is_crowded,
    }
    return pd.DataFrame([row])
