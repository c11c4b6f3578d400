"""Drawing documents that look like a target set, by importance weights.

Words and word sequences fall into hashed buckets.  A bucket gains by how much
more frequent it is in the target than in the corpus, and a document weighs
the mean gain of what it holds.  Seeded Gumbel noise turns the weights into a
draw without replacement: the documents with the highest sums are taken.

The last key that is taken is found by weighted median-of-medians selection.
Every partition reports the median of its remaining keys and how many there
are; the weighted median of those splits the keys so that a fixed share of
them drops out each time.  Only the documents taken are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running_totals import with_running_totals
from refinery.llm.storage import Scratch, Shared
from refinery.llm.text import ALNUM, list_column, slices, utf8, words
from refinery.sources.tables import read_parquet, table_path

BUCKETS = 10_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _featured(order: int, buckets: int):
    """Words of each document and the buckets of all its sequences of up to ``order`` words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                texts = batch.column(1)[a:b]
                found = words(texts, ALNUM)
                body = utf8(texts)[0].tobytes().translate(_LOWER)
                parts, rows = [], []
                for size in range(1, order + 1):
                    hashes, at = found.grams(size)
                    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                    starts = found.start[at[first][:, None] + np.arange(size)].tolist()
                    stops = found.stop[at[first][:, None] + np.arange(size)].tolist()
                    bucket = [
                        zlib.crc32(b" ".join([body[x:y] for x, y in zip(*spans, strict=True)])) % buckets
                        for spans in zip(starts, stops, strict=True)
                    ]
                    parts.append(np.array(bucket, np.int64)[inverse])
                    rows.append(found.row[at])
                row = np.concatenate(rows)
                by_row = np.argsort(row, kind="stable")
                listed = list_column(np.concatenate(parts)[by_row], row[by_row], b - a)
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(found.counts), listed.cast(pa.list_(pa.int32()))],
                    names=["id", "n_words", "buckets"],
                )

    return read


def _features(rows: DataFrame, id_col: str, text_col: str, order: int, buckets: int) -> DataFrame:
    texts = rows.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_featured(order, buckets), f"id {kind}, n_words long, buckets array<int>")


def _bucket_sizes(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(buckets, np.int64)
        for batch in batches:
            sizes += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(sizes)], names=["bucket", "n"])

    parts = features.select("buckets").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.where("n > 0").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's log frequency in the target exceeds that in the corpus."""
    every, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    pairs = zip(target.tolist(), corpus.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for t, s in pairs], np.int64)


def _weighed(gains: np.ndarray):
    """The floored mean gain of each document's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            sums = np.r_[0, np.cumsum(gains[lists.flatten().to_numpy()])]
            ends = np.cumsum(sizes)
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.record_batch(
                [batch.column("id"), batch.column("n_words"), pa.array(sizes), pa.array(weight)],
                names=["id", "n_words", "n_features", "weight"],
            )

    return weigh


def _split(low: tuple | None, pivot: tuple | None, high: tuple | None):
    """Per partition and side of ``pivot``: how many keys between ``low`` and ``high`` remain, and their median."""

    def after(cost: np.ndarray, ids: np.ndarray, key: tuple) -> np.ndarray:
        return (cost > key[0]) | ((cost == key[0]) & (ids > key[1]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("cost").to_numpy(), batch.column("id").to_numpy()) for batch in batches]
        if not parts:
            return
        cost, ids = (np.concatenate(column) for column in zip(*parts, strict=True))
        inside = np.ones(len(ids), bool)
        if low:
            inside &= after(cost, ids, low)
        if high:
            inside &= ~after(cost, ids, high) & ((cost != high[0]) | (ids != high[1]))
        cost, ids = cost[inside], ids[inside]
        side = np.ones(len(ids), np.int64)
        if pivot:
            side = np.where(after(cost, ids, pivot), 1, np.where((cost == pivot[0]) & (ids == pivot[1]), 0, -1))
        rows = []
        for s in (-1, 0, 1):
            some = np.flatnonzero(side == s)
            if len(some):
                middle = some[np.lexsort((ids[some], cost[some]))[(len(some) - 1) // 2]]
                rows.append((s, len(some), int(cost[middle]), int(ids[middle])))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["side", "n", "cost", "id"])

    return split


def cutoff_key(keys: DataFrame, take: int) -> tuple[int, int] | None:
    """The ``take``-th smallest ``(cost, id)``; none for 0.

    Each pass drops at least a quarter of the keys that remain, usually half.
    """
    if take < 1:
        return None
    low = pivot = high = None
    while True:
        parts = keys.select("cost", "id").mapInArrow(_split(low, pivot, high), "side long, n long, cost long, id long")
        sides = {s: [] for s in (-1, 0, 1)}
        for side, n, *key in parts.collect():
            sides[side].append((tuple(key), n))
        before, equal = (sum(n for _, n in sides[s]) for s in (-1, 0))
        if before < take <= before + equal:
            return pivot
        if take <= before:
            high, medians = pivot, sorted(sides[-1])
        else:
            low, take, medians = pivot, take - before - equal, sorted(sides[1])
        sizes = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(sizes, sizes[-1] / 2))][0]


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    least_words: int = 20,
    order: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_col: str = "doc_id",
    target_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with its weight and score, and its ``rank`` if drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    equal scores by the smaller id; the others' rank is null.  Returns
    ``id_col, n_features, weight, score, rank``.  Words are runs of ASCII
    letters, digits and non-ASCII characters, lower-cased in A-Z.  Null and
    empty texts have no features and weight 0; an empty target favours rare
    buckets.  Documents without an id are scored, never drawn; rows that repeat
    an id and text share a score and are drawn each for itself.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "target-resampling")
    features = scratch.keep(_features(docs.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col, order, buckets))
    wanted = _bucket_sizes(_features(target, target_id_col, text_col, order, buckets), buckets)
    gains = bucket_gains(_bucket_sizes(features, buckets), wanted)
    digits = F.substring(F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = features.mapInArrow(_weighed(gains), "id long, n_words long, n_features long, weight long")
    scored = scratch.keep(weighed.withColumn("score", F.col("weight") + noise).withColumn("cost", -F.col("score")))

    able = scored.where((F.col("n_words") >= least_words) & F.col("id").isNotNull())
    take = percent * able.count() // 100
    last = cutoff_key(able, take)
    drawn = F.lit(False)
    if last is not None:
        in_reach = (F.col("cost") < last[0]) | ((F.col("cost") == last[0]) & (F.col("id") <= last[1]))
        drawn = F.coalesce((F.col("n_words") >= least_words) & in_reach, F.lit(False))
    winners = with_running_totals(scored.where(drawn).withColumn("one", F.lit(1)), ["cost", "id"], ["one"], scratch)
    place = (F.col("before_one") + 1).cast("long")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return winners.select(*columns, F.when(place <= take, place).alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the corpus, drawn to resemble the benchmark."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return resample(docs, read_parquet(spark, table_path(tables_dir, "benchmark")))
