"""The transaction feature table produced continuously.

The type vocabulary and exact quartiles are fitted once over the whole
log in batch and saved as a small parameter table.  The stream then applies
only those saved parameters to every incoming row (a type missing from the
vocabulary gets all-zero indicators) and appends the features with the
file sink, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.features import RobustScale, fit_vocabulary, quartile_table
from refinery.plans.transactions import (
    MONEY_COLUMNS,
    TRANSFERS_SCHEMA,
    TRANSFERS_TABLE,
    TYPE_COLUMN,
    apply_features,
    read_transfers,
)
from refinery.sources.tables import read_parquet, streamed_table_path
from refinery.streaming.runner import drain
from refinery.workspace import join, new_workspace


def save_parameters(df: DataFrame, path: str) -> None:
    """Fit and save the vocabulary and the exact IQR of each money column.

    Rows are ``kind, name, value``: one ``vocabulary`` row per type and one
    ``iqr`` row per money column.
    """
    spark = df.sparkSession
    vocabulary = fit_vocabulary(df, TYPE_COLUMN)
    quartiles = quartile_table(df, MONEY_COLUMNS, exact=True).select(
        F.lit("iqr").alias("kind"), F.col("column_name").alias("name"), F.col("iqr").alias("value")
    )
    vocab = spark.createDataFrame([("vocabulary", v, None) for v in vocabulary], "kind string, name string, value double")
    vocab.unionByName(quartiles).coalesce(1).write.mode("overwrite").parquet(path)


def load_parameters(spark: SparkSession, path: str) -> tuple[list[str], RobustScale]:
    rows = read_parquet(spark, path).collect()
    vocabulary = sorted((r["name"] for r in rows if r["kind"] == "vocabulary"), key=lambda v: v.encode("utf-8"))
    iqr = {r["name"]: r["value"] for r in rows if r["kind"] == "iqr"}
    return vocabulary, RobustScale(iqr)


def transfers_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The transfer log read as a stream of files."""
    return spark.readStream.schema(TRANSFERS_SCHEMA).parquet(streamed_table_path(tables, TRANSFERS_TABLE))


def run_feature_stream(stream: DataFrame, params: str, out: str, checkpoint: str) -> None:
    """Append features of the streamed rows, using only the saved parameters."""
    vocabulary, scale = load_parameters(stream.sparkSession, params)
    writer = (
        apply_features(stream, vocabulary, scale)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    drain(writer, "transaction_features")


def stream_transaction_features(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Feature table from the streamed log with parameters fitted once in batch."""
    root = workdir or new_workspace(spark, "transaction_stream")
    params = join(root, "parameters")
    save_parameters(read_transfers(spark, tables), params)
    out = join(root, "features")
    run_feature_stream(transfers_stream(spark, tables), params, out, join(root, "checkpoints", "features"))
    return read_parquet(spark, out)
