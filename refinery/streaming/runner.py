"""Running streaming queries, over the data available now or without end.

Jobs here are ordinary Structured Streaming queries with a checkpoint
location.  By default ``drain`` runs one with ``trigger(availableNow=True)``:
it processes everything present at start and stops.  Run again with the same
checkpoint, it resumes after the last committed batch.  With a trigger such
as ``{"processingTime": "10 seconds"}`` the query keeps running instead.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from refinery.sources.tables import read_written
from refinery.workspace import join

#: Rows of a large state that one task reads and writes.
STATE_ROWS_PER_TASK = 500_000


def drain(writer: DataStreamWriter, name: str, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Start ``writer`` and wait until the available input is used up.

    With a ``trigger`` the running query is returned at once; the caller
    stops it.  Query names carry a random suffix so that jobs can run side by
    side in one session.
    """
    named = writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    if trigger is not None:
        return named.trigger(**trigger).start()
    query = named.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query


@contextmanager
def _settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Settings below ``spark.sql.`` that streams which start meanwhile get; restarted ones keep those in their checkpoint."""
    before = {name: spark.conf.get(f"spark.sql.{name}", None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(f"spark.sql.{name}") if value is None else spark.conf.set(f"spark.sql.{name}", value)


def _few_partitions(spark: SparkSession) -> int:
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def few_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams that start meanwhile get no more state partitions than there are cores.

    Every micro-batch opens and writes the state of every partition, which takes
    longer than the work on a small state.  A restarted stream keeps the number
    in its checkpoint.
    """
    return _settings(spark, **{"shuffle.partitions": _few_partitions(spark)})


def large_state(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Streams that start meanwhile can keep a state of about ``rows`` rows, whatever the executors' memory.

    The state lies on disk, in RocksDB, instead of the executors' heaps, and gets so
    many partitions that a task's part of it does not grow with the rows.
    """
    state = "streaming.stateStore"
    return _settings(
        spark,
        **{
            "shuffle.partitions": max(_few_partitions(spark), math.ceil(rows / STATE_ROWS_PER_TASK)),
            f"{state}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{state}.rocksdb.boundedMemoryUsage": "true",
        },
    )


def publish_versions(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes each batch as a complete new version of a small table.

    Every version has a folder of its own, so readers never meet a
    half-written table, and a repeated batch rewrites only its own version.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Not coalesce(1): that would also compute every partition of the batch in one task.
        batch.repartition(1).write.mode("overwrite").parquet(join(path, f"version={batch_id}"))

    return publish


def newest_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows published last."""
    versions = read_written(spark, path, StructType([*schema.fields]).add("version", LongType()))
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
