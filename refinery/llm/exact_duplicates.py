"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition forms a run of digests with the best copy of each.
Rounds merge ``FAN_IN`` neighbouring runs at a time until one is left, so a
text with any number of copies takes at most one row per run into a merge.
The way back down the same tree tells every document which copy stays; a
task there gets the copies of one text from one partition, never all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch
from refinery.sources.tables import read_parquet, table_path

FAN_IN = 16
#: Equal digests count as one text only if a second hash agrees as well.
_TEXT = ["text_sha256", "check"]


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Texts are equal when identical after removing ASCII white space; null
    counts as empty, and empty texts equal each other.  The copy with the
    most code points in the original stays, then the smallest id; a null id
    comes last.  Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the text without white space).  An empty table
    gives no rows; of repeated rows with the id that stays, all are kept;
    other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = scratch.keep(
        docs.select(F.col(id_col).alias("id"), F.length(text).alias("points"), _without_space(text).alias("body"))
        .select("id", "points", F.sha2("body", 256).alias("text_sha256"), F.xxhash64("body").alias("check"))
        .withColumn("run", F.spark_partition_id())
    )
    best = F.struct((-F.col("points")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id")
    # Each level is read twice, by the merge above it and on the way down, so it is written once.
    levels = [scratch.keep(digests.groupBy(*_TEXT, "run").agg(F.min(best).alias("best"), F.count("*").alias("size")))]
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        merged = merged.groupBy(*_TEXT, "run").agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        levels.append(scratch.keep(merged))

    found = levels[-1].where("size > 1").select(*_TEXT, "run", F.col("best.id").alias("keep_id"), "size")
    for level in reversed(levels[:-1]):
        own = level.select(*_TEXT, F.col("run").alias("own_run"), F.floor(F.col("run") / FAN_IN).cast("int").alias("run"))
        found = own.join(found, [*_TEXT, "run"]).drop("run").withColumnRenamed("own_run", "run")
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return digests.join(found, [*_TEXT, "run"], "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus with the copy of its text that stays."""
    return exact_duplicates(read_parquet(spark, table_path(tables_dir, "documents")))
