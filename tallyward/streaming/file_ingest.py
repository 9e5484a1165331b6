"""Streaming ingestion of contest files."""

from pyspark.sql import DataFrame

from tallyward import schemas
from tallyward.operators.ingest.delivery import Delivery
from tallyward.runtime import materialize, run_concurrently
from tallyward.sources.database import Database
from tallyward.sources.loose_files import read_file_parts
from tallyward.streaming.job import StreamJob

_ROWS_SCHEMA = (
    "file_path string, record_no bigint," + schemas.RESULTS_SCHEMA.partition(",")[2]
)
_QUARANTINE_SCHEMA = (
    "file_path string, record_no bigint, option_name string, reason string"
)


class FileIngest(StreamJob):
    """Appends each file's valid rows exactly once, using the batch load's rules, and quarantines the rest.

    Accepts a stream with file_path and file_text columns, or a listing-only stream from `stream_files`.
    """

    name = "file_ingest"

    def __init__(self, database: Database, elections: DataFrame) -> None:
        super().__init__(database)
        self._elections = materialize(elections)
        self._results = self._table("results", _ROWS_SCHEMA)
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = (
            batch_df if "file_text" in batch_df.columns else read_file_parts(batch_df)
        )
        delivery = Delivery.of(files_df, self._elections)
        run_concurrently(
            self.database.spark,
            lambda: self.quarantine.apply(delivery.quarantine(), batch_id),
            lambda: self._results.apply(delivery.rows(), batch_id),
        )

    def result(self) -> DataFrame:
        return self._results.read()
