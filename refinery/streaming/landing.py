"""Continuous ingestion and summarisation of customer landing data.

``bronze_stream_ingest`` appends every landing file to bronze with the
file sink, whose commit log makes each row land exactly once across
restarts.

``stream_segment_summary`` keeps the gold summary current as versions
arrive.  Spark's own aggregation state holds each customer's latest version, on disk;
after each micro-batch the summary over all customers is published anew.  A
micro-batch reads the state of every customer, so batches should be large.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from refinery.operators.cleaning import fill_defaults, latest_version
from refinery.operators.summaries import segment_summary
from refinery.plans.customers import LANDING_SCHEMA, LANDING_TABLE, SILVER_DEFAULTS, VERSION_ORDER, clean_versions, read_landing
from refinery.sources.tables import read_written, streamed_table_path
from refinery.streaming.runner import drain, large_state, newest_version, publish_versions
from refinery.workspace import join, new_workspace

SUMMARY_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("category", StringType()),
        StructField("total_customers", LongType()),
        StructField("average_income", DoubleType()),
        StructField("avg_satisfaction", DoubleType()),
    ]
)


def landing_stream(spark: SparkSession, tables: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing table read as a stream of files, all available ones per batch unless limited."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(streamed_table_path(tables, LANDING_TABLE))


def ingest_bronze(stream: DataFrame, bronze: str, checkpoint: str, trigger: Mapping[str, object] | None = None) -> None:
    """Append the stream to bronze unchanged."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    drain(writer, "bronze_ingest", trigger)


def bronze_stream_ingest(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Bronze built by streaming the landing data; every row exactly once."""
    root = workdir or new_workspace(spark, "bronze_stream")
    bronze = join(root, "bronze")
    ingest_bronze(landing_stream(spark, tables), bronze, join(root, "checkpoints", "bronze"))
    return read_written(spark, bronze, LANDING_SCHEMA)


def maintain_summary(
    stream: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None, customers_expected: int = 0
) -> None:
    """Publish the segment summary to ``path`` after each micro-batch of landing rows.

    A new stream's state is laid out for ``customers_expected``; it can hold more.
    """
    customers = latest_version(clean_versions(stream), "user_id", VERSION_ORDER)
    publish = publish_versions(path)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        publish(segment_summary(fill_defaults(batch, SILVER_DEFAULTS)), batch_id)

    writer = customers.writeStream.outputMode("complete").foreachBatch(summarise).option("checkpointLocation", checkpoint)
    with large_state(stream.sparkSession, customers_expected):
        drain(writer, "segment_summary", trigger)


def stream_segment_summary(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """The gold segment summary maintained from the landing stream."""
    root = workdir or new_workspace(spark, "segment_stream")
    path = join(root, "summary")
    landed = read_landing(spark, tables).count()  # there are no more customers than rows
    maintain_summary(landing_stream(spark, tables), path, join(root, "checkpoints", "summary"), customers_expected=landed)
    return newest_version(spark, path, SUMMARY_SCHEMA)
