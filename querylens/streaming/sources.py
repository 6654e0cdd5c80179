"""Streaming reads of the log tables and the sinks the live jobs write to.

Sources are Parquet file streams with the declared schema, so nothing is
inferred and files are taken in arrival order. Sinks are exactly-once:

* append sinks use Spark's file sink, whose commit log survives restarts;
* aggregates and per-key states go through :class:`Changelog`, which writes
  each micro-batch's updated rows into its own ``_batch`` partition with
  dynamic partition overwrite. A replayed batch rewrites the same partition,
  so a restart never doubles rows; the current value of a key is its row
  from the latest batch that touched it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from querylens import schemas
from querylens.sources import store
from querylens.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, for new streaming queries.

    A batch stores its changes, not whole database files, and does not look up every key it
    writes just to keep a count of all keys.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path`` (a folder of files, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(path.rpartition("/")[0] or ".")
    return reader.parquet(path)


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log table ``name`` under ``root``."""
    return stream_files(spark, table_path(root, name), schemas.TABLES[name], max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def adaptive_writes(spark: SparkSession) -> Iterator[None]:
    """Let Spark size the files of what a batch writes.

    A stream with state turns adaptive execution off in its session, as its state must keep
    its partitions. By the time a batch is handed over its state is planned, but without
    adaptive execution Spark ignores the hint to rebalance rows over files.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@dataclass(frozen=True)
class Changelog:
    """Per-batch rows of a keyed live table, with its latest-value view.

    After every ``compact_every`` batches the current rows are stored as a snapshot of their
    own beside the batches. A snapshot counts once it is complete; if it was stopped, its
    batch comes again and writes another. Older batches and snapshots are no longer read;
    removing them is left to the operator.
    """

    path: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_every: int = 20

    @property
    def snapshots(self) -> str:
        return f"{self.path}.snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with adaptive_writes(batch.sparkSession):
            # Without this every task would write a file of its own into every partition.
            rows = batch.hint("rebalance", *self.partition_by) if self.partition_by else batch
            (rows.withColumn("_batch", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*self.partition_by, "_batch").parquet(self.path))
            if (batch_id + 1) % self.compact_every == 0:
                self._compact(batch.sparkSession, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Store the rows that are current after ``batch_id`` as a snapshot."""
        if self.exists(spark):
            rows = self._current(spark, before=batch_id + 1)
            (rows.hint("rebalance", *self.partition_by).write.mode("error").option("partitionOverwriteMode", "static")
             .partitionBy(*self.partition_by).parquet(f"{self.snapshots}/{batch_id}-{uuid.uuid4().hex[:12]}"))

    def _current(self, spark: SparkSession, where: Column | None = None, before: int | None = None) -> DataFrame:
        """The rows that the latest batch touching a key wrote for it, with their _batch."""
        rows = spark.read.parquet(self.path)
        if before is not None:
            rows = rows.where(F.col("_batch") < before)
        snapshots = sorted(((int(name.split("-")[0]), name) for name in store.list_names(spark, self.snapshots)), reverse=True)
        for upto, name in snapshots:
            if (before is None or upto < before) and store.exists(spark, f"{self.snapshots}/{name}/_SUCCESS"):
                snapshot = spark.read.schema(rows.schema).parquet(f"{self.snapshots}/{name}")
                rows = rows.where(F.col("_batch") > upto).unionByName(snapshot)
                break
        if where is not None:
            rows = rows.where(where)
        newest = F.max("_batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("_batch") == F.col("_newest")).drop("_newest")

    def latest(self, spark: SparkSession, where: Column | None = None, before: int | None = None) -> DataFrame:
        """The current rows of every key: those from the latest batch that touched it.

        ``where`` filters stored rows first; it must only use columns that
        never change for a key (such as its partition columns), so that
        filtering before picking the latest rows is safe and prunes files.
        With ``before``, the table is read as it was before that batch.
        """
        return self._current(spark, where, before).drop("_batch")

    def exists(self, spark: SparkSession) -> bool:
        return any(not name.startswith(("_", ".")) for name in store.list_names(spark, self.path))


def to_changelog(df: DataFrame, log: Changelog, checkpoint: str,
                 after_batch: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query that writes every batch into ``log``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
