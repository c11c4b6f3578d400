"""Contiguous training shards of nearly equal size.

Documents are laid out in the order of a hash of their text, which mixes
sources and puts equal texts side by side.  Running totals of their sizes over
that order, cut at equal targets, give the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running_totals import with_running_totals
from refinery.llm.storage import Scratch
from refinery.sources.tables import read_parquet, table_path

#: Bytes a document takes in a shard beside its text.
RECORD_BYTES = 16
#: Copies of a text stay in one shard if together they are at most this share of it.
GROUP_SHARE = 0.05


def _cut(middle: Column, total: Column, shards: int) -> Column:
    return F.least(F.floor(middle / total * shards), F.lit(shards - 1)).cast("int")


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text_hash, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``RECORD_BYTES`` and ``slot`` counts
    a shard's rows from 0.  Null texts have no bytes; rows with a null or
    repeated id are rows like any other; an empty table gives no rows and, with
    fewer rows than shards, some shards stay empty.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = scratch.keep(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit(1).alias("row"),
        )
    )
    total = F.lit(sizes.agg(F.sum("size")).first()[0] or 1)
    placed = scratch.keep(
        with_running_totals(sizes, ["text_hash", "id"], ["size", "row"], scratch).withColumn(
            "cut", _cut(F.col("before_size") + F.col("size") / 2, total, shards)
        )
    )
    # A cut runs through at most one text's copies, so these are fewer rows than shards.
    torn = (
        placed.groupBy("text_hash")
        .agg(F.min("cut").alias("low"), F.max("cut").alias("high"), F.min("before_size").alias("start"), F.sum("size").alias("bytes"))
        .where((F.col("low") < F.col("high")) & (F.col("bytes") <= total / shards * GROUP_SHARE))
        .select("text_hash", _cut(F.col("start") + F.col("bytes") / 2, total, shards).alias("whole"))
    )
    placed = placed.join(F.broadcast(torn), "text_hash", "left").withColumn("shard", F.coalesce("whole", "cut"))
    first = placed.groupBy("shard").agg(F.min("before_row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col),
        "text_hash",
        "size",
        "text_crc32",
        "shard",
        (F.col("before_row") - F.col("first_row")).alias("slot"),
    )


def with_shards(docs: DataFrame, shards: int, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, which replace any of that name.

    Rows are numbered and written once, so equal rows get slots of their own.
    """
    numbered = docs.drop("shard", "slot").withColumn("_row_number", F.monotonically_increasing_id())
    numbered = Scratch(docs.sparkSession, "sharding").keep(numbered)
    places = assign_shards(numbered, shards, id_col="_row_number", text_col=text_col)
    return numbered.join(places.select("_row_number", "shard", "slot"), "_row_number").drop("_row_number")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write documents with ``shard`` and ``slot`` as one folder per shard, each in slot order."""
    docs.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the corpus goes when it is split into 40 shards by bytes."""
    placed = assign_shards(read_parquet(spark, table_path(tables_dir, "documents")), 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
