"""From raw documents to training shards, in stages that are written and read again.

Each stage takes ``(spark, docs, sf_dir)``: the session, what its predecessor
kept, and the folder with the other tables.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.llm import decontamination, language_id, mixing, near_duplicates, sharding
from refinery.llm.storage import Scratch
from refinery.sources.tables import read_parquet, table_path

#: Weights that sources get in turn, and the size of the mix against that of its input.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
SHARDS = 40


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the languages the corpus is labelled with."""
    found = language_id.predict_languages(docs, language_id.train(docs))
    rejected = found.where("not accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_parquet(spark, table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights."""
    return mixing.mix(docs, SOURCE_WEIGHTS, share=MIX_SHARE)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each row its shard and its place there."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("language_id", in_known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_parquet(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
