"""Mixing sources of a corpus to target weights by repeating and thinning documents.

A source's repetition rate is its target over its size.  Each document is
taken ``floor(rate)`` times, and once more with the probability that is left;
that draw is a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running_totals import with_running_totals
from refinery.llm.storage import Scratch
from refinery.sources.tables import read_parquet, table_path

#: Seeds tried for the draws of a source; the one that comes closest to its target is used.
SEEDS = 16
_UNIT = 1 << 52


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(item: Column, seed: Column) -> Column:
    """A number in [0, 1) that only depends on the item and the seed."""
    return F.pmod(F.xxhash64(item, seed), F.lit(_UNIT)) / _UNIT


def _copies(rate: Column, item: Column, seed: Column) -> Column:
    return F.floor(rate).cast("int") + F.when(_draw(item, seed) < rate - F.floor(rate), 1).otherwise(0)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], *, share: float, most: float, scratch: Scratch
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight.

    That is one common level: a target is ``min(cap, weight * level)``.  With
    sources ordered by cap per weight, each one's level follows from the
    totals before it, and the first that keeps under its own cap holds for
    all.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.select("*", F.col("source").isNull().alias("unnamed"), F.lit(1).alias("one"))
    ranked = with_running_totals(sources, ["unnamed", "source"], ["one"], scratch)
    turn = F.array(*(F.lit(float(w)) for w in weights))[(F.col("before_one") % len(weights)).cast("int")]
    capped = scratch.keep(
        ranked.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * float(most)).alias("cap"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    sums = capped.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = F.lit(share * (sums.size or 0)) - F.col("before_cap")
    level = (
        with_running_totals(capped, ["full_at", "source"], ["cap", "weight"], scratch)
        .withColumn("level", left / (F.lit(sums.weight) - F.col("before_weight")))
        .where("level <= full_at")
        .agg(F.min_by("level", F.struct("full_at", "source")))
        .first()[0]
    )
    filled = F.col("cap") if level is None else F.least("cap", F.col("weight") * level)
    return capped.select("source", "source_size", filled.alias("target"))


def source_rates(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    share: float,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and each source's target, repetition rate and seed."""
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.keep(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    )
    targets = source_targets(sizes, weights, share=share, most=most, scratch=scratch)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = scratch.keep(targets.withColumn("rate", rate))
    rates = targets.withColumnRenamed("source", "name")
    tried = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(k))).alias(f"s{k}") for k in range(SEEDS)]
    sums = sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).groupBy("name").agg(
        F.first("target").alias("aim"), *tried
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"s{k}") - F.col("aim")), F.lit(k).alias("seed")) for k in range(SEEDS)))
    seeds = sums.select("name", F.array_min(misses)["seed"].alias("seed"))
    chosen = rates.join(seeds, rates["name"].eqNullSafe(seeds["name"])).drop(seeds["name"])
    return sizes, scratch.keep(chosen)


def mix(docs: DataFrame, weights: Sequence[float], *, share: float, most: float = 2.0) -> DataFrame:
    """``docs`` with every document repeated or left out as its source's rate says.

    Columns are those of ``docs``, which must have ``doc_id``, ``text`` and
    ``source``; a null source is a source like any other.  Sources without
    words are left out, and an empty table stays empty.
    """
    _, rates = source_rates(docs, weights, share=share, most=most)
    rates = rates.select(*(F.col(c).alias(f"_mix_{c}") for c in ("name", "rate", "seed")))
    copies = _copies(F.col("_mix_rate"), F.col("doc_id"), F.col("_mix_seed"))
    return (
        docs.join(rates, docs["source"].eqNullSafe(rates["_mix_name"]))
        .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*docs.columns)
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources, half as large again, takes."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    sizes, rates = source_rates(docs, [3, 1, 2], share=1.5)
    taken = F.col("size") * _copies(F.col("rate"), F.col("id"), F.col("seed"))
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken")
    )
