"""Toxicity by comparing two language models.

A toxic and an ordinary Kneser-Ney model over words and word pairs are
learned from labelled documents; only expressions that tell both kinds apart
count.  The difference of their log-likelihoods per word, turned into a
probability on labelled documents kept out of the counts, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import kneser_ney
from refinery.llm.language_id import fold
from refinery.llm.storage import Shared
from refinery.llm.text import ALNUM, slices, words, Words
from refinery.sources.tables import read_parquet, table_path

ORDER = 2
#: Words and pairs count if one model finds them more likely by this log ratio (20 times).  What
#: lies below is which languages and topics the labelled documents happen to have, not toxicity.
TELLING = 3.0
#: They must also be spread over the labelled documents as chance would do it once in a million cases.
EVIDENCE = 24.0
#: Labelled documents of each kind that are used at most.
TRAINING_DOCUMENTS = 2_000


def _words(texts: pa.Array) -> Words:
    return words(texts, ALNUM)


class ToxicityModel:
    """Both language models and the line that separates their differences."""

    def __init__(self, model: kneser_ney.Model, slope: float, intercept: float):
        self.model, self.slope, self.intercept = model, slope, intercept

    def difference(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood per word as toxic text less that as ordinary text."""
        means = self.model.score(_words(texts))
        return means[:, self.model.classes.index("1")] - means[:, self.model.classes.index("0")]

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(texts) + self.intercept, -30, 30)))


def _even_out(model: kneser_ney.Model) -> None:
    """Drop pairs and words that tell little, so that pairs give way to their last word and words to unseen ones.

    How freely a word is followed by others is no sign of toxicity either.
    """
    for n, table in enumerate(model.grams):
        telling = np.abs(table.values[:, 0] - table.values[:, 1]) >= TELLING
        model.grams[n] = kneser_ney.HashTable(table.hashes[telling], table.values[telling])
    for table in model.contexts:
        table.values[:] = table.values.mean(axis=1, keepdims=True)


def _separate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through the cut that errs least on both kinds."""
    if toxic.all() or not toxic.any():
        return 1.0, 0.0
    values = np.unique(x)
    low = np.searchsorted(np.sort(x[~toxic]), values, side="right") / (~toxic).sum()
    high = 1 - np.searchsorted(np.sort(x[toxic]), values, side="right") / toxic.sum()
    best = int(np.argmax(low + high))
    cut = values[best : best + 2].mean()
    slope = 4 / max(x[toxic].mean() - cut, 1e-3)
    return float(slope), float(-slope * cut)


def train(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic"
) -> ToxicityModel | None:
    """Learn from documents that ``labels`` marks 1 or 0; None unless there are both."""
    marks = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
    marks = kneser_ney.bounded_sample(marks.where("id is not null and toxic in (0, 1)"), "toxic", "id", TRAINING_DOCUMENTS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(marks), "id")  # a bounded number of ids
    measured = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = kneser_ney.fit(sample.where(~measured), F.col("toxic"), F.col("text"), _words, ORDER, evidence=EVIDENCE)
    if model is None or model.classes != ["0", "1"]:
        return None
    _even_out(model)
    plain = ToxicityModel(model, 1.0, 0.0)

    shared = Shared(documents.sparkSession, plain)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxicity = shared.load()
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(toxicity.difference(batch.column(1)))], names=["toxic", "x"])

    held = sample.where(measured).where("text is not null").select("toxic", "text")
    seen = held.mapInArrow(differences, "toxic int, x double").toPandas()
    if len(seen):
        plain.slope, plain.intercept = _separate(seen["x"].to_numpy(), seen["toxic"].to_numpy() == 1)
    return plain


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, score)`` for each row; texts without words, and all without a model, score 0."""
    shared = Shared(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxicity = shared.load()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                texts = batch.column(1)[a:b]
                values = np.zeros(b - a)
                if toxicity is not None:
                    values = np.where(_words(texts).counts > 0, toxicity.score(texts), 0.0)
                yield pa.record_batch([batch.column(0)[a:b], pa.array(values)], names=["id", "score"])

    out = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return out.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out fifth of them."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train(docs, read_parquet(spark, table_path(tables_dir, "labels")).where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
