"""Benchmark passages in documents, found by winnowing.

Of every ``WINDOW - GRAM + 1`` consecutive word 5-grams, the one with the
smallest hash is a fingerprint.  Ten words that a document shares with a
benchmark item hold such a group of 5-grams, hence a common fingerprint.
Fingerprints that meet are extended word by word in both directions, and the
span counts if it reaches the window's length.  Items shorter than a window
are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch, bit_filter, passes
from refinery.llm.text import ALNUM, slices, words, Words
from refinery.sources.tables import read_parquet, table_path

WINDOW = 10
GRAM = 5
_REACH = WINDOW - GRAM  # words around a fingerprint that a window may hold on either side
_AROUND = GRAM + 2 * _REACH
_PRINT = pa.struct([("hash", pa.int64()), ("size", pa.int64()), ("at", pa.int64()), ("around", pa.list_(pa.int64()))])
_SCHEMA = "id {id}, n_words long, prints array<struct<hash long, size long, at long, around array<long>>>"


def _winnowed(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all rows: hashes and the first word's index."""
    hashes, at = found.grams(GRAM)
    n = len(hashes) - _REACH
    if n <= 0:
        return hashes[:0], at[:0]
    full = at[_REACH:] - at[:n] == _REACH
    least = np.minimum.reduce([hashes[k : k + n] for k in range(_REACH + 1)])
    chosen = np.zeros(len(hashes), bool)
    for k in range(_REACH + 1):
        chosen[k : k + n] |= full & (hashes[k : k + n] == least)
    return hashes[chosen], at[chosen]


def _fingerprints(short: Sequence[int], bits: np.ndarray | None, edge: int):
    """Rows of ``(id, n_words, prints)``; with ``short`` sizes, whole texts or n-grams of that size too.

    Without ``bits`` the texts are benchmark items: all their fingerprints are
    returned, and an item shorter than a window is one print.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = words(batch.column(1)[a:b], ALNUM)
                counts = found.counts
                firsts = np.cumsum(counts) - counts
                parts = [(*_winnowed(found), 0)]
                for size in short:
                    hashes, at = found.grams(size)
                    if bits is None:
                        whole = counts[found.row[at]] == size
                        hashes, at = hashes[whole], at[whole]
                    parts.append((hashes, at, size))
                if bits is not None:
                    parts = [(h[ok := passes(bits, h)], at[ok], size) for h, at, size in parts]
                hashes, at = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
                size = np.repeat([p[2] for p in parts], [len(p[0]) for p in parts])
                row = found.row[at]
                order = np.argsort(row, kind="stable")
                hashes, at, size, row = hashes[order], at[order], size[order], row[order]
                near = at[:, None] + np.arange(-_REACH, GRAM + _REACH)
                inside = (near >= firsts[row][:, None]) & (near < (firsts + counts)[row][:, None])
                around = np.full(near.shape, edge, np.int64)
                around[inside] = found.hashes.view(np.int64)[near[inside]]
                around = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(at) + 1, dtype=np.int32) * _AROUND), pa.array(around.reshape(-1))
                )
                prints = pa.StructArray.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(size.astype(np.int64)), pa.array(at - firsts[row]), around],
                    fields=list(_PRINT),
                )
                bounds = np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds), prints)],
                    names=["id", "n_words", "prints"],
                )

    return read


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that two texts share around a common fingerprint, if long enough."""
    for batch in batches:
        size, at = batch.column("size").to_numpy(), batch.column("at").to_numpy()
        mine, theirs = (batch.column(c).flatten().to_numpy().reshape(-1, _AROUND) for c in ("around", "item_around"))
        same = mine == theirs
        left = np.logical_and.accumulate(same[:, _REACH - 1 :: -1], axis=1).sum(axis=1)
        right = np.logical_and.accumulate(same[:, _REACH + GRAM :], axis=1).sum(axis=1)
        same_gram = same[:, _REACH : _REACH + GRAM].all(axis=1)
        start = np.where(size > 0, at, at - left)
        stop = np.where(size > 0, at + size, at + GRAM + right)
        keep = pa.array((size > 0) | (same_gram & (stop - start >= WINDOW)))
        yield pa.record_batch(
            [batch.column("id"), batch.column("item"), pa.array(start), pa.array(stop)], names=["id", "item", "start", "stop"]
        ).filter(keep)


def _read(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return texts.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def shared_spans(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """``(id, n_words)`` of every row and ``(id, item, start, stop)`` of every shared span of words.

    Words are runs of ASCII letters, digits and non-ASCII characters,
    lower-cased in A-Z.  Null and empty texts have none and share nothing.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = _read(benchmark, item_col, text_col)
    printed = scratch.keep(
        items.mapInArrow(
            _fingerprints(range(1, WINDOW), None, edge=1), _SCHEMA.format(id=items.schema["id"].dataType.simpleString())
        )
    )
    known = scratch.keep(
        printed.select(F.col("id").alias("item"), F.explode("prints").alias("print")).select(
            "item", "print.hash", "print.size", F.col("print.around").alias("item_around")
        )
    )
    short = sorted(row[0] for row in known.where("size > 0").select("size").distinct().collect())
    texts = _read(docs, id_col, text_col)
    found = scratch.keep(
        texts.mapInArrow(
            _fingerprints(short, bit_filter(known, "hash"), edge=2),
            _SCHEMA.format(id=texts.schema["id"].dataType.simpleString()),
        )
    )
    met = found.select("id", F.explode("prints").alias("print")).select("id", "print.*").join(known, ["hash", "size"])
    kinds = {name: met.schema[name].dataType.simpleString() for name in ("id", "item")}
    spans = met.select("id", "item", "size", "at", "around", "item_around").mapInArrow(
        _extended, f"id {kinds['id']}, item {kinds['item']}, start long, stop long"
    )
    return found.select("id", "n_words"), scratch.keep(spans)


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_words, n_hit, items)`` per row: words inside shared windows, and the items they come from.

    Rows that repeat an id count as one document; a null id is never hit.
    """
    sizes, spans = shared_spans(docs, benchmark, id_col=id_col, item_col=item_col, text_col=text_col)
    words = spans.select("id", F.explode(F.sequence("start", F.col("stop") - 1)).alias("word")).distinct()
    hits = words.groupBy("id").agg(F.count("*").alias("n_hit"))
    items = spans.select("id", F.col("item").cast("string").alias("item")).distinct()
    items = items.groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    none = F.array().cast("array<string>")
    return sizes.join(hits.join(items, "id"), "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The documents that share no window with the benchmark."""
    _, spans = shared_spans(docs, benchmark, id_col=id_col)
    hit = spans.select(F.col("id").alias(id_col)).distinct()
    return docs.join(hit, id_col, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every document of the corpus repeats benchmark items."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    found = contamination(docs, read_parquet(spark, table_path(tables_dir, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
