"""Streaming wine quality inference.

Raw measurement messages are decoded (invalid ones quarantined with a
reason, never stopping the stream), standardized and projected by the saved
preprocessor, scored by the saved classifier, and published as results.
Two more streams over the results topic keep an all-time count per grade
name and append a feed of wines graded good or better.  Every stream has
its own checkpoint, so a restart resumes after the last committed batch.
Messages derived from a raw message carry its partition and offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from refinery.functions.wine import MEASUREMENT_COLUMNS, MEASUREMENTS
from refinery.operators import messages as msg
from refinery.operators.models import load_model
from refinery.plans.wine import (
    MODEL_INPUT_TOPIC,
    RAW_TOPIC,
    RESULT_TOPIC,
    graded_topic,
    load_halves,
    raw_topic,
    read_samples,
    train_grade_model,
    train_preprocessor,
)
from refinery.sources.tables import read_written
from refinery.sources.topics import (
    ENVELOPE_SCHEMA,
    Topic,
    carried,
    envelope,
    origin,
    origin_headers,
    publish_stream,
    read_topic,
    stream_topic,
)
from refinery.streaming.runner import drain, few_state_partitions, newest_version, publish_versions
from refinery.workspace import join, new_workspace

RAW_STRUCT = StructType([StructField(member, DoubleType()) for _, member in MEASUREMENTS])
MODEL_INPUT_SCHEMA = StructType(
    [StructField("raw", RAW_STRUCT), StructField("data", ArrayType(ArrayType(DoubleType())))]
)
RESULT_SCHEMA = StructType([StructField("quality", IntegerType()), StructField("raw", RAW_STRUCT)])
CLEAN_TOPIC = f"{RAW_TOPIC}_clean"
IDENTITY = ("topic", "partition", "offset")
COUNT_SCHEMA = StructType([StructField("grade", StringType()), StructField("messages", LongType())])
FEED_SCHEMA = StructType(
    [StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType())]
    + [StructField(c, DoubleType()) for c in MEASUREMENT_COLUMNS]
    + [StructField("quality", StringType())]
)
REASON_SCHEMA = StructType([StructField("reason", StringType()), StructField("messages", LongType())])


def _derived() -> dict[str, F.Column]:
    """Envelope fields that tie a message to the raw message it derives from."""
    place = {"partition": F.col("partition"), "offset": F.col("offset")}
    return place | {"headers": origin_headers(**place)}


def _origin(source_topic: str) -> list[F.Column]:
    partition = origin("partition").cast("int").alias("partition")
    return [F.lit(source_topic).alias("topic"), partition, origin("offset").alias("offset")]


def _raw_struct() -> F.Column:
    return F.struct(*[F.col(c).alias(member) for c, member in MEASUREMENTS])


def _raw_columns(prefix: str) -> list[F.Column]:
    return [F.col(f"{prefix}.`{member}`").alias(c) for c, member in MEASUREMENTS]


def _json_bytes(col: F.Column) -> F.Column:
    return F.encode(F.to_json(col, {"ignoreNullFields": "false"}), "UTF-8")


def preprocess(decoded: DataFrame, preprocessor) -> DataFrame:
    """Valid messages with ``data``, the 1 x k matrix of projected features."""
    projected = preprocessor.transform(decoded)
    return projected.select(
        *IDENTITY, *MEASUREMENT_COLUMNS, F.array(vector_to_array("pca")).alias("data")
    )


def model_input_messages(preprocessed: DataFrame) -> DataFrame:
    value = _json_bytes(F.struct(_raw_struct().alias("raw"), F.col("data")))
    return preprocessed.select(
        *envelope(MODEL_INPUT_TOPIC, F.lit("processed"), value, **_derived())
    )


def classify(model_input: DataFrame, classifier) -> DataFrame:
    """Score decoded ``model_input`` rows (``raw`` fields and ``data``)."""
    features = model_input.withColumn("pca", array_to_vector(F.flatten("data")))
    return classifier.transform(features).withColumn("quality", F.col("_prediction").cast("int"))


def result_messages(scored: DataFrame) -> DataFrame:
    value = _json_bytes(F.struct(F.col("quality"), _raw_struct().alias("raw")))
    return scored.select(
        *envelope(RESULT_TOPIC, F.lit("result"), value, **_derived())
    )


def decode_model_input(messages: DataFrame, source_topic: str = RAW_TOPIC) -> DataFrame:
    body = F.from_json(F.decode("value", "UTF-8"), MODEL_INPUT_SCHEMA).alias("m")
    return messages.select(*_origin(source_topic), body).select(
        *IDENTITY, *_raw_columns("m.raw"), F.col("m.data").alias("data")
    )


def decode_results(messages: DataFrame, source_topic: str = RAW_TOPIC) -> DataFrame:
    body = F.from_json(F.decode("value", "UTF-8"), RESULT_SCHEMA).alias("r")
    return messages.select(*_origin(source_topic), body).select(
        *IDENTITY, *_raw_columns("r.raw"), F.col("r.quality").alias("quality")
    )


class Workspace:
    """Topics, tables and checkpoints of one streaming run.

    With ``kafka`` connection options the topics are Kafka topics.  With a
    ``trigger`` the streams keep running instead of stopping when the
    available input is used up.
    """

    def __init__(
        self, root: str, kafka: Mapping[str, str] | None = None, trigger: Mapping[str, object] | None = None
    ):
        self.root, self.kafka, self.trigger = root, kafka, trigger

    def topic(self, name: str) -> Topic:
        if self.kafka:
            return Topic(name, kafka=self.kafka)
        return Topic(name, path=join(self.root, "topics", name))

    def table(self, name: str) -> str:
        return join(self.root, "tables", name)

    def checkpoint(self, name: str) -> str:
        return join(self.root, "checkpoints", name)


def run_preprocessing(spark: SparkSession, source: Topic, preprocessor, ws: Workspace) -> Topic:
    """Raw topic -> valid messages -> preprocessor -> ``model_input`` topic."""
    decoded = msg.decode_raw(stream_topic(spark, source))
    out = ws.topic(MODEL_INPUT_TOPIC)
    drain(publish_stream(model_input_messages(preprocess(decoded, preprocessor)), out, ws.checkpoint("preprocess")), "preprocess", ws.trigger)
    return out


def run_cleaning(spark: SparkSession, source: Topic, ws: Workspace) -> Topic:
    """Raw topic -> valid messages, each delivery once -> clean topic; headers name the source message."""
    first = msg.first_deliveries(msg.valid_raw(stream_topic(spark, source)))
    place = {"partition": F.col("partition"), "offset": F.col("offset")}
    headers = origin_headers(**place, topic=F.col("topic"))
    cleaned = first.select(*envelope(CLEAN_TOPIC, F.col("key"), F.col("value"), **place, headers=headers))
    out = ws.topic(CLEAN_TOPIC)
    drain(publish_stream(cleaned, out, ws.checkpoint("clean")), "clean", ws.trigger)
    return out


def run_quarantine(spark: SparkSession, source: Topic, ws: Workspace) -> str:
    """Raw topic -> rejected messages with their reason -> quarantine table."""
    rejected = msg.reject_raw(stream_topic(spark, source))
    path = ws.table("quarantine")
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", ws.checkpoint("quarantine"))
        .outputMode("append")
    )
    drain(writer, "quarantine", ws.trigger)
    return path


def run_reason_counts(spark: SparkSession, source: Topic, ws: Workspace) -> str:
    """Raw topic -> running count of rejected messages per reason, republished after each batch."""
    counts = msg.reject_raw(stream_topic(spark, source)).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    path = ws.table("reason_counts")
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(path)).option(
        "checkpointLocation", ws.checkpoint("reason_counts")
    )
    with few_state_partitions(spark):
        drain(writer, "reason_counts", ws.trigger)
    return path


def run_scoring(spark: SparkSession, source: Topic, classifier, ws: Workspace) -> Topic:
    """``model_input`` topic -> classifier -> ``wine_quality`` topic."""
    inputs = decode_model_input(stream_topic(spark, source))
    out = ws.topic(RESULT_TOPIC)
    drain(publish_stream(result_messages(classify(inputs, classifier)), out, ws.checkpoint("score")), "score", ws.trigger)
    return out


def run_direct_scoring(spark: SparkSession, source: Topic, model, ws: Workspace) -> Topic:
    """Raw topic -> valid messages -> chained model -> ``wine_quality`` topic."""
    decoded = msg.decode_raw(stream_topic(spark, source))
    scored = model.transform(decoded).withColumn("quality", F.col("_prediction").cast("int"))
    out = ws.topic(RESULT_TOPIC)
    drain(publish_stream(result_messages(scored), out, ws.checkpoint("score")), "score", ws.trigger)
    return out


def run_grade_counts(spark: SparkSession, source: Topic, ws: Workspace) -> str:
    """Results topic -> running count per grade name, republished after each batch."""
    counted = msg.counted_grades(msg.assess_graded(stream_topic(spark, source)))
    counts = counted.groupBy("grade").agg(F.count(F.lit(1)).alias("messages"))
    path = ws.table("grade_counts")
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_versions(path)).option(
        "checkpointLocation", ws.checkpoint("grade_counts")
    )
    with few_state_partitions(spark):
        drain(writer, "grade_counts", ws.trigger)
    return path


def run_good_feed(spark: SparkSession, source: Topic, ws: Workspace) -> str:
    """Results topic -> wines graded good or better -> appended feed table."""
    feed = msg.good_feed(msg.assess_graded(stream_topic(spark, source)))
    path = ws.table("good_feed")
    writer = (
        feed.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", ws.checkpoint("good_feed"))
        .outputMode("append")
    )
    drain(writer, "good_feed", ws.trigger)
    return path


def _train(spark: SparkSession, tables: str, ws: Workspace):
    return train_grade_model(spark, read_samples(spark, tables), join(ws.root, "training"))


# -- registered jobs ----------------------------------------------------------


def stream_topic_read(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Every raw message once, read as a stream from the earliest offset."""
    ws = Workspace(workdir or new_workspace(spark, "topic_read"))
    path = ws.table("raw_messages")
    writer = (
        stream_topic(spark, raw_topic(tables))
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", ws.checkpoint("raw_messages"))
        .outputMode("append")
    )
    drain(writer, "topic_read")
    return read_written(spark, path, ENVELOPE_SCHEMA)


def stream_clean_topic(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """The clean topic: every valid raw measurement message once, with the message it came from."""
    ws = Workspace(workdir or new_workspace(spark, "clean_topic"))
    return read_topic(spark, run_cleaning(spark, raw_topic(tables), ws)).select(
        "key",
        "value",
        carried("topic").alias("source_topic"),
        carried("partition").cast("int").alias("source_partition"),
        carried("offset").cast("bigint").alias("source_offset"),
    )


def stream_preprocess(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Valid raw messages with their projected features, via the ``model_input`` topic."""
    ws = Workspace(workdir or new_workspace(spark, "stream_preprocess"))
    preprocessor = train_preprocessor(read_samples(spark, tables), join(ws.root, "training"))
    topic = run_preprocessing(spark, raw_topic(tables), load_model(preprocessor), ws)
    return decode_model_input(read_topic(spark, topic))


def stream_score(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Valid raw messages with their predicted grade, via the ``wine_quality`` topic."""
    ws = Workspace(workdir or new_workspace(spark, "stream_score"))
    trained = _train(spark, tables, ws)
    model = load_halves(trained.preprocessor_path, trained.classifier_path)
    topic = run_direct_scoring(spark, raw_topic(tables), model, ws)
    return decode_results(read_topic(spark, topic))


def stream_grade_counts(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """All-time count of graded messages per grade name."""
    ws = Workspace(workdir or new_workspace(spark, "grade_counts"))
    return newest_version(spark, run_grade_counts(spark, graded_topic(tables), ws), COUNT_SCHEMA)


def quarantine_reason_counts(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """All-time count of quarantined raw messages per reason."""
    ws = Workspace(workdir or new_workspace(spark, "reason_counts"))
    return newest_version(spark, run_reason_counts(spark, raw_topic(tables), ws), REASON_SCHEMA)


def stream_good_feed(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Feed of graded messages rated good or better with their measurements."""
    ws = Workspace(workdir or new_workspace(spark, "good_feed"))
    return read_written(spark, run_good_feed(spark, graded_topic(tables), ws), FEED_SCHEMA)


def stream_inference(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Train, then raw topic -> model input -> results -> grade counts and good feed."""
    ws = Workspace(workdir or new_workspace(spark, "stream_inference"))
    trained = _train(spark, tables, ws)
    source = raw_topic(tables)
    model_input = run_preprocessing(spark, source, load_model(trained.preprocessor_path), ws)
    run_quarantine(spark, source, ws)
    results = run_scoring(spark, model_input, load_model(trained.classifier_path), ws)
    run_good_feed(spark, results, ws)
    return newest_version(spark, run_grade_counts(spark, results, ws), COUNT_SCHEMA)
