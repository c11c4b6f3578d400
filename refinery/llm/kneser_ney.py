"""Interpolated Kneser-Ney models of several classes, kept in sorted hash arrays.

The classes (languages, or toxic and ordinary text) share one set of tables:
per order, the sorted hashes of all n-grams seen in any class with a column of
log-probabilities for each class, and the sorted hashes of all contexts with
their back-off weights.  Below single symbols all classes fall back to the
same counts (how many classes have a symbol), so one that is rare everywhere
tells no class from another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch
from refinery.llm.text import gram_hash, mix, slices, with_starts, Words


#: Taken off every count; its sum goes to the next lower order.
DISCOUNT = 0.75
Reader = Callable[[pa.Array], Words]


class HashTable:
    """Rows of values found by 64-bit hash: sorted hashes with an index over their first bits."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)
        bits = max(1, int(len(hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        cells = self.hashes >> self.shift
        self.starts = np.searchsorted(cells, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash, or -1."""
        cell = (hashes >> self.shift).astype(np.int64)
        at, end = self.starts[cell], self.starts[cell + 1]
        out = np.full(len(hashes), -1, np.int32)
        open_ = np.flatnonzero(at < end)
        at, end = at[open_], end[open_]
        while len(open_):
            hit = self.hashes[at] == hashes[open_]
            out[open_[hit]] = at[hit]
            more = ~hit & (at + 1 < end)
            open_, at, end = open_[more], at[more] + 1, end[more]
        return out


class Model:
    """Log-probabilities of symbols under every class."""

    def __init__(self, classes: list, order: int, grams: list[HashTable], contexts: list[HashTable], unseen: float):
        self.classes, self.order, self.grams, self.contexts, self.unseen = classes, order, grams, contexts, unseen

    def score(self, sequence: Words) -> np.ndarray:
        """Mean log-probability of each row's symbols, one column per class; 0 for rows without symbols."""
        padded = with_starts(sequence, self.order - 1)
        total = np.zeros((sequence.rows, len(self.classes)))
        hashes, at = padded.grams(self.order)
        last = at + self.order - 1
        row = padded.row[last]
        for order in range(self.order, 0, -1):
            found = self.grams[order - 1].find(hashes)
            hit = found >= 0
            self._add(total, row[hit], self.grams[order - 1].values[found[hit]])
            last, row = last[~hit], row[~hit]
            if order == 1:
                total += np.bincount(row, minlength=sequence.rows)[:, None] * self.unseen
                continue
            known = self.contexts[order - 1].find(_grams_ending(padded, last - 1, order - 1))
            seen = known >= 0
            self._add(total, row[seen], self.contexts[order - 1].values[known[seen]])
            hashes = _grams_ending(padded, last, order - 1)
        return total / np.maximum(sequence.counts, 1)[:, None]

    @staticmethod
    def _add(total: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(row, values[:, k], minlength=len(total))


def _grams_ending(sequence: Words, last: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the ``order`` symbols that end at each position."""
    return gram_hash([sequence.hashes[last - k] for k in range(order - 1, -1, -1)])


def bounded_sample(labelled: DataFrame, label: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of the id."""
    sizes = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, most / size)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1 << 30)) / (1 << 30) < share)


def _types(reader: Reader, order: int):
    """Distinct n-grams of each batch and label, with their context, suffix, count and number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = []
            for a, b in slices(batch.column(1)):
                padded = with_starts(reader(batch.column(1)[a:b]), order - 1)
                label = batch.column(0)[a:b].to_numpy(zero_copy_only=False)
                _, at = padded.grams(order)
                last = at + order - 1
                for n in range(1, order + 1):
                    gram = _grams_ending(padded, last, n)
                    first = np.zeros(len(gram), np.int64)
                    first[np.unique(gram ^ mix(padded.row[last].astype(np.uint64)), return_index=True)[1]] = 1
                    frame.append(
                        pd.DataFrame(
                            {
                                "label": label[padded.row[last]],
                                "n": n,
                                "gram": gram,
                                "context": _grams_ending(padded, last - 1, n - 1) if n > 1 else np.uint64(0),
                                "suffix": _grams_ending(padded, last, n - 1) if n > 1 else np.uint64(0),
                                "first": first,
                            }
                        )
                        .groupby(["label", "n", "gram", "context", "suffix"])["first"]
                        .agg(times="size", texts="sum")
                        .reset_index()
                    )
            if frame:
                out = pd.concat(frame)
                for name in ("gram", "context", "suffix"):
                    out[name] = out[name].to_numpy().view(np.int64)
                yield pa.RecordBatch.from_pandas(out, preserve_index=False)

    return count


def _uneven_grams(types: DataFrame, evidence: float) -> DataFrame:
    """N-grams whose numbers of texts in each class differ from chance by ``evidence`` in the log-likelihood ratio test."""
    sizes = types.where("n = 1").groupBy("label").agg(F.sum("texts")).collect()
    everywhere = sum(size for _, size in sizes)
    value = F.lit(0.0)
    for label, size in sizes:
        texts = F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0))
        expected = F.sum("texts") * (size / everywhere)
        value += F.when(texts > 0, 2 * texts * F.log(texts / expected)).otherwise(0)
    found = types.groupBy("n", "gram").agg(value.alias("value"))
    return found.where(F.col("value") >= evidence).select("n", "gram", F.lit(True).alias("uneven"))


def fit(
    examples: DataFrame,
    label: Column,
    content: Column,
    reader: Reader,
    order: int,
    *,
    evidence: float | None = None,
) -> Model | None:
    """Models of every label from a bounded table of examples; None without any.

    With ``evidence``, the model keeps only n-grams spread over the classes'
    texts so unevenly that the log-likelihood ratio test gives at least this
    value, and the back-off weights of their contexts; the others are scored as
    shorter ones.  So a few chance sightings don't count.

    Spark counts the n-grams; the driver receives the distinct ones, whose
    number is bounded by the examples.
    """
    keys = ["label", "n", "gram", "context", "suffix"]
    rows = examples.select(label.cast("string").alias("label"), content.alias("text")).where("text is not null")
    counted = rows.mapInArrow(
        _types(reader, order), "label string, n long, gram long, context long, suffix long, times long, texts long"
    )
    counted = counted.groupBy(*keys).agg(F.sum("times").alias("times"), F.sum("texts").alias("texts"))
    types = Scratch(examples.sparkSession, "ngrams").keep(counted)
    # Below the highest order, a gram counts once for each symbol seen before it.
    wider = types.where("n > 1").groupBy("label", (F.col("n") - 1).alias("n"), F.col("suffix").alias("gram"))
    lower_orders = types.where(F.col("n") < order).drop("times").join(
        wider.agg(F.count("*").alias("times")), ["label", "n", "gram"]
    )
    levels = lower_orders.select(*keys, "times").unionByName(types.where(F.col("n") == order).drop("texts"))
    totals = levels.groupBy("label", "n", "context").agg(
        F.sum("times").alias("total"), (F.count("*") * DISCOUNT).alias("cut")
    )
    if evidence is not None:
        levels = levels.join(_uneven_grams(types, evidence), ["n", "gram"], "left").where("n = 1 or uneven")
        totals = totals.join(levels.select("n", "context"), ["n", "context"], "left_semi")
    own, total = levels.toPandas(), totals.toPandas()
    if own.empty:
        return None
    classes = sorted(total["label"].unique())
    for frame in (own, total):
        frame["label"] = np.searchsorted(classes, frame["label"])
        for name in frame.columns.intersection(["gram", "context", "suffix"]):
            frame[name] = frame[name].to_numpy().view(np.uint64)

    single = own[own["n"] == 1].groupby("gram").size()  # a symbol counts once for each class that has it
    spread = DISCOUNT * len(single) / single.sum() / (len(single) + 1)
    lower = HashTable(single.index.to_numpy(), ((single.to_numpy() - DISCOUNT) / single.sum() + spread)[:, None].repeat(len(classes), 1))
    grams, contexts = [], []
    for n in range(1, order + 1):
        level, sums = own[own["n"] == n], total[total["n"] == n]
        seen = level.drop_duplicates("gram")
        at = lower.find((seen["gram"] if n == 1 else seen["suffix"]).to_numpy())
        below = np.where(at[:, None] >= 0, lower.values[at], spread).astype(float)
        table, weights = np.empty((len(seen), len(classes))), {}
        for k in range(len(classes)):
            of = sums[sums["label"] == k].set_index("context")
            weights[k] = of["cut"] / of["total"]
            times = level[level["label"] == k].set_index("gram")["times"].reindex(seen["gram"]).fillna(0).to_numpy()
            size = of["total"].reindex(seen["context"]).to_numpy()
            weight = weights[k].reindex(seen["context"]).fillna(1).to_numpy()
            table[:, k] = np.nan_to_num(np.maximum(times - DISCOUNT, 0) / size) + weight * below[:, k]
        lower = HashTable(seen["gram"].to_numpy(), table)
        kept = np.ones(len(seen), bool) if evidence is None else seen["uneven"].notna().to_numpy()
        grams.append(HashTable(seen["gram"].to_numpy()[kept], np.log(table[kept])))
        weight = pd.DataFrame(weights).fillna(1.0)
        contexts.append(HashTable(weight.index.to_numpy().astype(np.uint64), np.log(weight.to_numpy())))
    return Model(classes, len(grams), grams, contexts, float(np.log(spread)))
