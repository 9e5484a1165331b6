"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward.sources.database import Database
from tallyward.streaming.live_table import LiveTable, MergeFunction, appended


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in one database folder so that it can stop and resume.

    Jobs do not set a watermark, because a report that arrives days late must still update the result.
    """

    name: str
    output_mode = "append"

    def __init__(self, database: Database) -> None:
        self.database = database
        self.root = f"{database.root}/{self.name}"
        self.inbox = f"{self.root}/inbox"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. The same batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream_df: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the job on `stream_df`. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return [self._launch(writer, "checkpoint", trigger)]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _table(
        self, name: str, schema: str, merge: MergeFunction = appended
    ) -> LiveTable:
        return LiveTable(self.database.table(f"{self.name}/{name}"), schema, merge)

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str, trigger: dict
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.root}/{checkpoint_name}")
        return (writer.trigger(**trigger) if trigger else writer).start()
