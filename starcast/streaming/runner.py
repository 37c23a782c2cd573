"""Write a stream to a change log, committing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.plans.scratch import materialize, scratch_scope
from starcast.session import default_settings
from starcast.sources.changelog import ChangeLog, Table

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A group of started streaming queries, with a ``read`` callable that returns the output committed so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def along_with(self, other: Self) -> Self:
        """Return a job that combines both jobs' queries and reads this job's result."""
        return replace(self, queries=[*self.queries, *other.queries])

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def write_changes(
    stream: DataFrame,
    log: ChangeLog,
    compute_changes: Callable[[DataFrame], dict[str, DataFrame]],
    interval: str | None,
    capture: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Commit the changes computed from micro-batch n as version n + 1; version 0 is reserved for initial state.

    The batch is materialized first, using ``capture`` if given. This runs its stateful operators exactly once,
    no matter how often the batch is read, even when a replayed batch has already been committed.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialized = capture(batch) if capture else materialize(batch, spark)
            if batch_id + 1 > log.last_number():
                log.commit(batch_id + 1, **compute_changes(materialized))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{log.store.root}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _ROCKSDB_STATE_CONFIG):
        return writer.foreachBatch(process_batch).start()


def start_table_sink(
    stream: DataFrame,
    table: Table,
    output: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Write the stream to a single table, applying ``transform`` to each micro-batch."""
    log = ChangeLog(stream.sparkSession, output, table)
    query = write_changes(stream, log, lambda df: {table.name: transform(df)}, interval)
    return StreamJob([query], lambda: log.read(table))
