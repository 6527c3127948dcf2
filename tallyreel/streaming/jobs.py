"""Streaming query startup and exactly-once sinks.

Spark replays a micro-batch that was in progress when a query stopped. Every sink here commits the
batch id together with the rows and skips batches that are already committed.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyreel.operators.ordering import last_row_per_group
from tallyreel.sources.literals import create_literal_df
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tallyreel.workspace import materialize_checkpoint

# Vocabulary and event id state is never evicted, so store it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark reads these settings only from the session, so the temporary overrides must not overlap.
_start_lock = threading.Lock()


def is_replayed_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is a replay of the table's last committed batch."""
    if table.has_reached(batch_id + 1):
        raise RuntimeError(
            f"{table.path} holds batch {table.mark}, but the query is at batch {batch_id}. "
            "Its checkpoint was lost or reset; start the job on a new output folder."
        )
    return table.mark == batch_id


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a ``read`` function that returns their current output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to end and return the result. If one fails, all are stopped."""
        try:
            running = self.queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def presented(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a job with the same queries that applies ``transform`` to its output on read."""
        return StreamJob(self.queries, lambda: transform(self.read()))


@dataclass(frozen=True)
class StreamOutput:
    """Output directory for a job's tables and checkpoints. Reusing it resumes the job.

    Without ``every``, the job processes the available data and stops. With a trigger interval
    such as ``"1 minute"``, it keeps running.
    """

    spark: SparkSession
    path: str
    every: str | None = None

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamJob:
        """Append a stream to a Parquet directory using Spark's file sink."""
        path = f"{self.path}/{name}"
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        reader = partial(self.spark.read.schema(df.schema).parquet, path)
        return StreamJob((self.start(name, writer),), reader)

    def append_derived(
        self, name: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamJob:
        """Apply a batch ``transform`` to each micro-batch and append the result."""

        def write_batch(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            # Materialize first: the transform may read its input several times, or not at all.
            table.add(transform(materialize_checkpoint(batch_df)), batch_id)

        schema = transform(self._without_rows(df)).schema
        open_table = partial(VersionedTable, self.spark, f"{self.path}/{name}", schema)
        return self._write_each_batch_once(name, df, "append", open_table, write_batch)

    def upsert(self, name: str, agg_df: DataFrame, key: Sequence[str]) -> StreamJob:
        """Upsert a streaming aggregate by ``key``, writing only the rows each batch changed."""

        def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
            return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

        def write_batch(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            table.add(with_batch_id(batch_df, batch_id), batch_id)

        keep_latest = partial(last_row_per_group, by=key, order=["batch_id"])
        schema = with_batch_id(agg_df, 0).schema
        open_table = partial(
            KeyedTable, self.spark, f"{self.path}/{name}", key, keep_latest, schema
        )
        job = self._write_each_batch_once(
            name, agg_df, "update", open_table, write_batch
        )
        return job.presented(lambda df: df.drop("batch_id"))

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamJob:
        """Maintain one row per key using ``merge_fn``. The table itself is the only state."""

        def write_batch(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            table.add(merge_fn(batch_df), batch_id)

        open_table = partial(
            KeyedTable, self.spark, f"{self.path}/{name}", key, merge_fn, df.schema
        )
        return self._write_each_batch_once(name, df, "append", open_table, write_batch)

    def replace(
        self, name: str, agg_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamJob:
        """Apply a batch ``transform`` to the complete aggregate and overwrite a small report."""

        def write_batch(
            table: VersionedTable, batch_df: DataFrame, batch_id: int
        ) -> None:
            table.replace(transform(batch_df), batch_id)

        schema = transform(self._without_rows(agg_df)).schema
        open_table = partial(VersionedTable, self.spark, f"{self.path}/{name}", schema)
        return self._write_each_batch_once(
            name, agg_df, "complete", open_table, write_batch
        )

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query checkpointed under ``path``, with ``STATE_STORE_SETTINGS`` as defaults."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
        conf = self.spark.conf
        sc = self.spark.sparkContext
        settings = dict(STATE_STORE_SETTINGS)
        if sc.master.startswith("local"):
            # Spark never coalesces state partitions, and the default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _start_lock:
            unset_keys = [key for key in settings if conf.get(key, None) is None]
            for key in unset_keys:
                conf.set(key, settings[key])
            try:
                # The query copies the session config on start, so it is safe to restore afterwards.
                return writer.trigger(**trigger).start()
            finally:
                for key in unset_keys:
                    conf.unset(key)

    def _without_rows(self, stream_df: DataFrame) -> DataFrame:
        return create_literal_df(self.spark, [], stream_df.schema)

    def _write_each_batch_once(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        open_table: Callable[[], VersionedTable],
        write_batch: Callable[[VersionedTable, DataFrame, int], None],
    ) -> StreamJob:
        table = open_table()

        def write_once(batch_df: DataFrame, batch_id: int) -> None:
            if is_replayed_batch(table, batch_id):
                # The batch still has to run, or its state store updates would be lost.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(table, batch_df, batch_id)

        query = self.start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(write_once)
        )
        return StreamJob((query,), lambda: open_table().read())
