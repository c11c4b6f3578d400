"""How far streamed wine measurements have moved from the samples that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.wine import MEASUREMENT_COLUMNS
from refinery.operators import messages as msg
from refinery.operators.distances import distribution_distances
from refinery.plans.wine import raw_topic, read_samples
from refinery.sources.topics import read_topic
from refinery.workspace import join, new_workspace


def _stacked(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per measurement."""
    pairs = [F.struct(F.lit(c).alias("measurement"), F.col(c).alias("value")) for c in MEASUREMENT_COLUMNS]
    return rows.select(*keys, F.inline(F.array(*pairs)))


def measurement_drift(spark: SparkSession, messages: DataFrame, samples: DataFrame, root: str) -> DataFrame:
    """Each day's valid messages against the samples, per measurement.

    ``distance`` is the largest difference between the share of messages and the
    share of samples up to any value: 0 for equal distributions, 1 for ones that
    don't overlap.  Re-sent messages count each time.
    """
    decoded = msg.decode_raw(messages.withColumn("offset", F.struct("offset", F.to_date("timestamp").alias("day"))))
    found = distribution_distances(
        spark,
        _stacked(decoded.select(F.col("offset.day").alias("grp"), *MEASUREMENT_COLUMNS), "grp"),
        _stacked(samples).where(F.abs("value") < float("inf")),
        join(root, "counted_values"),
    )
    return found.select(
        F.col("grp").alias("day"),
        "measurement",
        F.col("n").alias("messages"),
        F.col("mean").alias("message_mean"),
        F.col("reference_n").alias("samples"),
        F.col("reference_mean").alias("sample_mean"),
        "distance",
    )


def daily_measurement_drift(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Distance of every day's raw measurement messages from the labelled samples."""
    root = workdir or new_workspace(spark, "measurement_drift")
    return measurement_drift(spark, read_topic(spark, raw_topic(tables)), read_samples(spark, tables), root)
