"""A ``foreachBatch`` sink that writes each micro-batch to batch tables exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodesift import filesystem
from lodesift.scale.scratch import scratch_scope
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.steps import StepCheckpoints


class ResultTable(Protocol):
    """A stored result that is updated in numbered batches, such as a batch table."""

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""

    def read(self) -> DataFrame:
        """Return the result as of the latest committed batch."""


class Maintained(NamedTuple):
    """A running query and the table that holds its result."""

    query: StreamingQuery
    table: ResultTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def open_managed_table(
    stream: DataFrame, folder: str, name: str, keys: Sequence[str] = ()
) -> BatchTable:
    """Open a table in a streaming job's directory, with automatic cleanup while the job runs."""
    return BatchTable(
        stream.sparkSession, filesystem.join(folder, name), keys, tidies=True
    )


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], object],
    result_table: ResultTable,
    interval: str | None,
    **settings: object,
) -> Maintained:
    """Start a query that calls ``process_batch(batch ID, new or updated rows)`` per micro-batch.

    ``process_batch`` must write ``result_table`` last. On restart, Spark replays the in-flight
    batch, and batch tables skip batches they have already committed. With an ``interval`` such as
    "1 minute", the query runs until stopped; otherwise it terminates after processing the available
    input. A job can only resume from ``folder`` with its original ``settings``.
    """
    if settings:
        StepCheckpoints(stream.sparkSession, folder).require_settings(**settings)
    last_committed_id = result_table.last_batch()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == last_committed_id:
            # Spark only commits a batch's state once all of its rows have been computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(batch_id, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", filesystem.join(folder, "checkpoint"))
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
    return Maintained(query, result_table)


def upsert(
    stream: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    interval: str | None,
    **settings: object,
) -> Maintained:
    """Upsert a streaming aggregate into the table ``name``, writing only the changed keys."""
    table = open_managed_table(stream, folder, name, keys)
    return start(stream, folder, table.write, table, interval, **settings)
