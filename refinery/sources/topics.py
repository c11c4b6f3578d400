"""Message topics as Spark sources and sinks.

A topic is read as envelope rows ``topic, partition, offset, key, value,
headers, timestamp``.  Two transports share that schema:

* a Kafka topic, through Spark's Kafka source and sink (the connector must
  be on the classpath); reads start at the earliest offset;
* a file topic: a folder of Parquet files holding envelope rows, read with
  the file source, whose checkpointed file log gives the same resume-after-
  restart behaviour.  A file topic has no broker-assigned offsets; writers
  carry the identity of the message they derive from, or leave it null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from refinery.sources.tables import read_written

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])

ENVELOPE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("headers", ArrayType(HEADER)),
        StructField("timestamp", TimestampNTZType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``path`` (which may be a pattern) names a file topic; ``kafka`` holds Kafka connection options such as
    ``{"kafka.bootstrap.servers": ...}`` and makes ``name`` the Kafka topic.
    """

    name: str
    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None


def no_headers() -> Column:
    """An empty header list (a constant, folded at planning time)."""
    return F.from_json(F.lit("[]"), ArrayType(HEADER))


def origin_headers(partition: Column, offset: Column, topic: Column | None = None) -> Column:
    """Headers that carry a source message's place, which a broker does not keep for messages derived from it."""
    places = {"partition": partition, "offset": offset} | ({} if topic is None else {"topic": topic})
    return F.array(
        *(
            F.struct(F.lit(f"source_{name}").alias("key"), F.encode(value.cast("string"), "UTF-8").alias("value"))
            for name, value in places.items()
        )
    )


def carried(name: str) -> Column:
    """What a message's headers say of its source's ``topic``, ``partition`` or ``offset``; null if nothing."""
    found = F.filter("headers", lambda h: h["key"] == f"source_{name}")
    return F.decode(F.get(found, F.lit(0))["value"], "UTF-8")


def origin(name: str) -> Column:
    """``partition`` or ``offset`` of the message that one was derived from, else its own."""
    return F.coalesce(carried(name).cast("bigint"), F.col(name))


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        F.coalesce(F.col("headers"), no_headers()).alias("headers"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages currently in the topic, as a batch."""
    if topic.kafka:
        raw = (
            spark.read.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
            .load()
        )
        return _from_kafka(raw)
    return read_written(spark, topic.path, ENVELOPE_SCHEMA)


def stream_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as an unbounded stream from its earliest message."""
    if topic.kafka:
        raw = (
            spark.readStream.format("kafka")
            .options(**topic.kafka)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
            .load()
        )
        return _from_kafka(raw)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    return reader.parquet(topic.path).select(*ENVELOPE_COLUMNS)


def envelope(
    topic: str,
    key: Column,
    value: Column,
    *,
    partition: Column | None = None,
    offset: Column | None = None,
    headers: Column | None = None,
) -> list[Column]:
    """Envelope columns for messages to publish; a null value fails the job."""
    checked = F.when(
        value.isNull(), F.raise_error(F.lit(f"refusing to publish a null value to {topic}")).cast("binary")
    ).otherwise(value)
    return [
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(None)).cast("int").alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("bigint").alias("offset"),
        key.cast("binary").alias("key"),
        checked.alias("value"),
        (headers if headers is not None else no_headers()).alias("headers"),
        F.localtimestamp().cast("timestamp_ntz").alias("timestamp"),
    ]


def publish(df: DataFrame, topic: Topic) -> None:
    """Append envelope rows to a topic (batch)."""
    if topic.kafka:
        df.select("key", "value", "headers").write.format("kafka").options(**topic.kafka).option(
            "topic", topic.name
        ).save()
    else:
        df.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(topic.path)


def publish_stream(df: DataFrame, topic: Topic, checkpoint: str):
    """Start a streaming query appending envelope rows to a topic."""
    if topic.kafka:
        writer = (
            df.select("key", "value", "headers")
            .writeStream.format("kafka")
            .options(**topic.kafka)
            .option("topic", topic.name)
        )
    else:
        writer = df.select(*ENVELOPE_COLUMNS).writeStream.format("parquet").option("path", topic.path)
    return writer.option("checkpointLocation", checkpoint).outputMode("append")
