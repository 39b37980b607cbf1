"""Run configuration for streaming queries, and three sinks for exactly-once table writes."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardiolake.session import Settings, session_settings
from cardiolake.sources import files
from cardiolake.sources.keyed_table import KeyedTable

MAX_SMALL_STATE_PARTITIONS = 64
# Keep per-message or per-device state on executor disks in RocksDB, and upload only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A query copies the session config at startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for a streaming query.

    Without an ``interval``, the query processes all available data and stops. With one, such as ``"10 seconds"``,
    it runs indefinitely on a processing-time trigger.

    ``state_partitions`` sets the partition count for large state and defaults to the session's shuffle partitions.
    The count is fixed when the query first starts.
    """

    progress_path: str
    interval: str | None = None
    state_partitions: int | None = None

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, progress_path=f"{self.progress_path}/{name}")

    def append(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        large_state: bool = False,
    ) -> StreamingQuery:
        """Append to a Parquet table. The file sink's metadata log hides partial output from failed micro-batches."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(
            df, writer, path, self._state_settings(df.sparkSession, large_state)
        )

    def upsert(
        self, aggregates: DataFrame, table: KeyedTable, large_state: bool = False
    ) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch into a keyed table."""

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            if table.has(batch_tag(batch_id)):
                # This replayed batch is already committed, but must still be evaluated to update Spark's state store.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, batch_tag(batch_id))

        writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return self._start(
            aggregates,
            writer,
            table.path,
            self._state_settings(aggregates.sparkSession, large_state),
        )

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None], path: str
    ) -> StreamingQuery:
        """Pass each non-empty micro-batch to ``write_batch``, which writes under ``path``.

        Batches may be replayed, so the callback must be idempotent. If it raises, the query stops and the batch is
        not committed to the checkpoint.
        """

        def write_if_not_empty(batch: DataFrame, batch_id: int) -> None:
            if not batch.isEmpty():
                write_batch(batch, batch_id)

        return self._start(
            df, df.writeStream.foreachBatch(write_if_not_empty), path, settings={}
        )

    def _state_settings(self, spark: SparkSession, large_state: bool) -> Settings:
        """Return state store settings. Small state uses few partitions, as each writes files every micro-batch."""
        small_state_partitions = min(
            math.ceil(spark.sparkContext.defaultParallelism / 2),
            MAX_SMALL_STATE_PARTITIONS,
        )
        partitions = self.state_partitions if large_state else small_state_partitions
        return ({_SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}) | (
            ROCKSDB_STATE_SETTINGS if large_state else {}
        )

    def _start(
        self, df: DataFrame, writer: DataStreamWriter, path: str, settings: Settings
    ) -> StreamingQuery:
        spark = df.sparkSession
        if not files.exists(
            spark, f"{self.progress_path}/metadata"
        ) and not files.is_missing_or_empty(spark, path):
            raise ValueError(
                f"{path} holds the output of another stream: {self.progress_path} has no progress to go on from, "
                "and new micro-batches would be mistaken for the old ones"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _START_LOCK, session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.progress_path)
                .trigger(**trigger)
                .start()
            )


def batch_tag(batch_id: int) -> str:
    """Return the tag that identifies a micro-batch's commit to a keyed table."""
    return f"batch{batch_id}"


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
