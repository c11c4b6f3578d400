"""How right the deployed wine classifier is, from grades that arrive apart from the measurements.

Measurement messages name their sample in the key and are scored as they come.
Tasters publish their grades to a topic of their own, keyed the same way.  Both
sides are kept in streaming state, one row per sample, since either may come
first and by any delay.  A sample counts once, when its second half arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from refinery.functions.wine import raw_message_assessment
from refinery.operators.metrics import classification_metrics
from refinery.plans.wine import score
from refinery.sources.tables import read_written
from refinery.sources.topics import Topic, stream_topic
from refinery.streaming.runner import drain, few_state_partitions, publish_versions
from refinery.streaming.wine import Workspace
from refinery.workspace import join

PAIR_SCHEMA = StructType(
    [StructField("quality", IntegerType()), StructField("prediction", IntegerType()), StructField("samples", LongType())]
)
ACCURACY_SCHEMA = "rows long, accuracy double, macro_f2 double, version long"


def _sample_id() -> Column:
    return F.col("key").cast("string").try_cast("bigint").alias("sample_id")


def predictions(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """``sample_id, prediction`` of each sample's first valid message."""
    assessed = messages.select(_sample_id(), raw_message_assessment(F.col("value")).alias("v"))
    valid = assessed.where("v.reason IS NULL AND sample_id IS NOT NULL").select("sample_id", "v.*")
    return score(model, valid.dropDuplicates(["sample_id"])).select("sample_id", "prediction")


def tasted(messages: DataFrame) -> DataFrame:
    """``sample_id, quality`` of each sample's first readable grade, whose message is like ``{"quality": 6}``."""
    grade = F.from_json(F.col("value").cast("string"), "quality int")["quality"].alias("quality")
    return messages.select(_sample_id(), grade).dropna().dropDuplicates(["sample_id"])


def _add_counts(counts_path: str, accuracy_path: str) -> Callable[[DataFrame, int], None]:
    """Publish what the version before says plus the batch; a repeated batch starts from the same version again."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = read_written(spark, counts_path, StructType([*PAIR_SCHEMA.fields]).add("version", LongType()))
        versions = versions.where(F.col("version") < batch_id)
        before = versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0])).drop("version")
        pairs = batch.select("quality", "prediction", F.lit(1).cast("bigint").alias("samples")).unionByName(before)
        total = pairs.groupBy("quality", "prediction").agg(F.sum("samples").alias("samples"))
        publish_versions(counts_path)(total, batch_id)
        published = spark.read.schema(PAIR_SCHEMA).parquet(join(counts_path, f"version={batch_id}"))
        accuracy = classification_metrics(published, "quality", "prediction", beta=2.0, counts="samples")
        publish_versions(accuracy_path)(accuracy.withColumnRenamed("macro_f", "macro_f2"), batch_id)

    return add


def run_live_accuracy(
    spark: SparkSession, measurements: Topic, grades: Topic, model: PipelineModel, ws: Workspace
) -> tuple[str, str]:
    """Both topics -> running samples per grade and prediction, and running accuracy and macro F2.

    Returns the folders of the two tables, which get a new version with each micro-batch.
    """
    matched = predictions(stream_topic(spark, measurements), model).join(tasted(stream_topic(spark, grades)), "sample_id")
    counts, accuracy = ws.table("live_pairs"), ws.table("live_accuracy")
    writer = matched.writeStream.outputMode("append").foreachBatch(_add_counts(counts, accuracy)).option(
        "checkpointLocation", ws.checkpoint("live_accuracy")
    )
    with few_state_partitions(spark):
        drain(writer, "live_accuracy", ws.trigger)
    return counts, accuracy
