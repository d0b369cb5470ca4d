"""Idempotent streaming sinks: replaying a batch after a restart leaves the output unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feverline.sources.stored import StoredTable


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """The output location and trigger of a streaming query.

    With an `interval` such as "5 minutes", the query runs until stopped. Without one, it processes
    all available files and terminates, which suits scheduled jobs.
    """

    output: str
    interval: str | None = None

    def append(self, df: DataFrame) -> RunningStream:
        """Append every row exactly once, relying on the commit log of Spark's file sink."""
        path = f"{self.output}/current"
        query = self._start(df.writeStream.format("parquet").option("path", path))
        reader = df.sparkSession.read.schema(df.schema)
        return RunningStream(query, lambda: reader.parquet(path))

    def upsert_months(
        self, totals: DataFrame, group_keys: Sequence[str]
    ) -> RunningStream:
        """Upsert the changed rows of a monthly aggregate by `group_keys` and `month_start`.

        The table is partitioned by month, and each batch rewrites only the affected partitions.
        """
        keys = [*group_keys, "month_start"]
        table = StoredTable(
            totals.sparkSession, self.output, totals.schema, "month_start"
        )
        query = self.for_each_batch(
            totals, "update", lambda updates: table.upsert(updates, keys)
        )
        return RunningStream(query, table.read)

    def for_each_batch(
        self, df: DataFrame, output_mode: str, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call `write_batch` on each micro-batch. It must be idempotent, as the last may replay."""
        writer = df.writeStream.outputMode(output_mode)
        return self._start(
            writer.foreachBatch(lambda batch_df, _batch_id: write_batch(batch_df))
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        return writer.trigger(**trigger).start()
