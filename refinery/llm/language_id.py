"""Language identification by character models, one per language.

Interpolated Kneser-Ney models over four characters are learned from labelled
documents.  A text gets the language whose model has the lowest cross-entropy
per character.  Texts that fit no model are recognised by a limit measured on
labelled documents kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import kneser_ney
from refinery.llm.storage import Shared
from refinery.llm.text import letters, slices
from refinery.sources.tables import read_parquet, table_path

ORDER = 4
#: Labelled documents of each language that are used at most.
TRAINING_DOCUMENTS = 1_000
#: Texts are rejected beyond so many times the cross-entropy that this share of known documents stays
#: below.  A few odd or wrongly labelled documents don't move it.
USUAL = 0.95
MARGIN = 2.0
#: Texts of fewer characters say too little to be rejected.
LEAST_EVIDENCE = 20
UNKNOWN = "und"
#: Characters that count as independent evidence at most when stating confidence.
EVIDENCE = 50


class LanguageModel:
    """Character models with the highest cross-entropy at which a text still fits each language."""

    def __init__(self, model: kneser_ney.Model | None, limits: np.ndarray):
        self.model, self.limits = model, limits

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text fits the language."""
        found = letters(texts)
        lettered = np.bincount(found.row[found.hashes > 1], minlength=found.rows) > 0
        if self.model is None:
            return [UNKNOWN] * found.rows, np.zeros(found.rows), lettered
        means = self.model.score(found)
        best = means.argmax(axis=1)
        lead = means.max(axis=1)
        weight = np.minimum(found.counts, EVIDENCE)[:, None]
        confidence = 1 / np.exp((means - lead[:, None]) * weight).sum(axis=1)
        names = [self.model.classes[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, confidence, 0.0), lettered & ((-lead <= self.limits[best]) | (found.counts < LEAST_EVIDENCE))


def train(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language that ``lang_col`` names, from at most ``TRAINING_DOCUMENTS`` each."""
    labelled = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang is not null and text is not null")
    sample = kneser_ney.bounded_sample(labelled, "lang", "id", TRAINING_DOCUMENTS)
    measured = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = kneser_ney.fit(sample.where(~measured), F.col("lang"), F.col("text"), letters, ORDER)
    if model is None:
        return LanguageModel(None, np.zeros(0))

    shared = Shared(documents.sparkSession, model)

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.load()
        for batch in batches:
            found = letters(batch.column(1))
            means = model.score(found)
            best = means.argmax(axis=1)
            right = np.array(model.classes)[best] == batch.column(0).to_numpy(zero_copy_only=False)
            known = np.flatnonzero(right & (found.counts >= LEAST_EVIDENCE))
            yield pa.record_batch([pa.array(best[known]), pa.array(-means.max(axis=1)[known])], names=["best", "entropy"])

    held = sample.where(measured).select(F.col("lang").cast("string"), "text")
    usual = (
        held.mapInArrow(entropies, "best long, entropy double")
        .groupBy("best").agg(F.percentile("entropy", F.lit(USUAL))).collect()
    )
    limits = np.full(len(model.classes), max((row[1] for row in usual), default=np.inf) * MARGIN)
    for best, entropy in usual:
        limits[best] = entropy * MARGIN
    return LanguageModel(model, limits)


def predict_languages(
    docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, lang_pred, score, accepted)`` for each row.

    A null text, or one without any letter, is ``und`` with score 0 and not
    accepted.  If no language was learned, every text is ``und`` with score 0,
    and accepted if it has a letter.  Ids may be null or repeat; other columns
    are ignored.
    """
    shared = Shared(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.load()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                names, confidence, fits = languages.predict(batch.column(1)[a:b])
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(names, pa.string()), pa.array(confidence), pa.array(fits)],
                    names=["id", "lang_pred", "score", "accepted"],
                )

    out = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return out.mapInArrow(predict, "id long, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def fold(id_column: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter of them."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    held_out = fold(F.col("doc_id"), 4) == 2
    found = predict_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
