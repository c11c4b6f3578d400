"""Near-duplicate documents by MinHash coordinates in an inverted index.

Every document posts its MinHash coordinates.  Two documents whose shingle
sets are similar enough agree in at least ``MATCHES`` of the ``COORDINATES``
(a pair at similarity 0.8 misses that about once in 100,000 times), so

* a document with fewer coordinates that anyone shares is skipped, and
* the others are posted under their rarest coordinates alone: of any
  ``COORDINATES - MATCHES + 1`` coordinates, such a pair shares at least one.

Documents that meet in a posting list are merged if enough of their
coordinates agree; pairs that are merged already are skipped.  In the
clusters this gives, links are confirmed on the full shingle sets.  Copies
with equal sets count once, and large lists and clusters are compared by way
of pivots (see ``comparisons``), so a group costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.comparisons import equal_sets, groups_of_all, linked_groups, of_leaders
from refinery.llm.components import with_roots
from refinery.llm.storage import only, Scratch
from refinery.llm.text import list_column, mix, runs, set_sums, shingle_sets, shingles, slices, SPACED, utf8
from refinery.sources.tables import read_parquet, table_path

COORDINATES = 64
MATCHES = 36
#: Postings, or documents and shingles, that one task compares on average.
BLOCK_POSTINGS = 4_000
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 1_000_000
_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"


def _sketches(keys: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """One byte of every coordinate, as a binary column: enough to count how many agree."""
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32) * np.int32(COORDINATES)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(keys.astype(np.uint8))])


def _signatures(shingle: int):
    salts = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in slices(texts):
                hashes, row = shingles(texts[a:b], shingle, SPACED)
                starts, n = runs(row), b - a
                filled = row[starts]
                counts = np.bincount(row, minlength=n)
                sums = set_sums(hashes, row, n)
                keys = np.empty((len(filled), COORDINATES), np.uint64)
                if len(filled):
                    for k, salt in enumerate(salts):
                        least = np.minimum.reduceat((hashes ^ salt) * (salt | np.uint64(1)), starts)
                        keys[:, k] = mix(least + np.uint64(k))
                yield pa.record_batch(
                    [
                        batch.column(0)[a:b],
                        pa.array(counts),
                        *sums,
                        list_column(keys.reshape(-1), np.repeat(filled, COORDINATES), n),
                        _sketches(keys, filled, n),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
                )

    return sign


def _overlaps(values: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """How many values each two rows share."""
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    fresh = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    row = row[shared]
    column = np.cumsum(fresh[shared]) - 1
    out = np.zeros((n, n), np.float32)
    step = 2_048
    bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + step, step))
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        cells = np.zeros((n, step), np.float32)
        cells[row[a:b], column[a:b] - k * step] = 1
        out += cells @ cells.T
    return out


def _confirmed(percent: int):
    """Links between the documents of each cluster in a group, as one row per linked document."""

    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by("cluster").combine_chunks()
        clusters, ids = group["cluster"].to_numpy(), group["id"].to_numpy()
        lists = group["shingles"].chunk(0)
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sizes = np.diff(bounds)
        nodes, roots = [], []
        starts = runs(clusters)
        for a, b in zip(starts, np.r_[starts[1:], len(clusters)], strict=True):
            n, size = b - a, sizes[a:b]
            both = _overlaps(values[bounds[a] : bounds[b]], np.repeat(np.arange(n), size), n)
            linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
            label = ids[a:b].copy()
            while True:
                least = np.where(linked, label[None, :], label[:, None]).min(axis=1)
                if (least == label).all():
                    break
                label = least
            moved = label != ids[a:b]
            nodes.append(ids[a:b][moved])
            roots.append(label[moved])
        empty = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([empty, *nodes]), "b": np.concatenate([empty, *roots])})

    return confirm


def _settled(pairs: np.ndarray, n: int) -> np.ndarray:
    """The smallest member that each of ``n`` members is connected to by ``pairs``."""
    label = np.arange(n)
    while (label[pairs[0]] != label[pairs[1]]).any():
        least = label[pairs].min(axis=0)
        for side in pairs:
            np.minimum.at(label, label[side], least)
            np.minimum.at(label, side, least)
        label = label[label]
    return label


def _merged(group: pa.Table) -> pa.Table:
    """Documents connected by pairs in a posting list whose coordinates agree often enough.

    Lists are compared at growing distances, all of them at once.  A pair that
    earlier ones connect is left out.
    """
    group = group.sort_by("cluster").combine_chunks()
    lists = runs(group["cluster"].to_numpy())
    ids, document = np.unique(group["id"].to_numpy(), return_inverse=True)
    sketch = utf8(group["sketch"].chunk(0))[0].reshape(-1, COORDINATES)
    end = np.repeat(np.r_[lists[1:], len(document)], np.diff(np.r_[lists, len(document)]))
    label = np.arange(len(ids))
    first, distance, pairs = np.arange(len(document)), 1, np.empty((2, 0), np.int64)
    while len(first := first[first + distance < end[first]]):
        a = first[label[document[first]] != label[document[first + distance]]]
        a = a[(sketch[a] == sketch[a + distance]).sum(axis=1) >= MATCHES]
        if len(a):
            pairs = np.concatenate([pairs, [document[a], document[a + distance]]], axis=1)
            label = _settled(pairs, len(ids))
            pairs = np.stack([np.arange(len(ids)), label])[:, label != np.arange(len(ids))]
        distance += 1
    return pa.table({"a": ids[pairs[0]], "b": ids[pairs[1]]})


def _candidate_clusters(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, cluster)`` of documents connected by pairs with at least ``MATCHES`` equal coordinates."""
    posted = signatures.select("id", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("df")).where("df > 1")
    rarest = F.slice(F.array_sort("posts"), 1, F.size("posts") - (MATCHES - 1))
    prefixes = scratch.keep(
        posted.join(shared, "key")
        .groupBy("id")
        .agg(F.collect_list(F.struct("df", "key")).alias("posts"))
        .where(F.size("posts") >= MATCHES)
        .select("id", rarest["key"].alias("keys"))
        .join(signatures.select("id", "sketch"), "id")
    )
    postings = prefixes.select("id", "sketch", F.explode("keys").alias("cluster"))
    return with_roots(linked_groups(postings, F.lit(1 / BLOCK_POSTINGS), _merged, scratch))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Two documents are linked when their sets of lower-cased ``shingle``-word
    shingles have ``100 * intersection >= percent * union``; a group is
    everything reachable over links.  Returns ``id_col``, ``n_shingles``,
    ``component_id`` (the group's smallest id) and ``kept`` (true for that
    document).  Null, empty and blank texts have no shingles and stay alone;
    an empty table gives no rows; rows that repeat an id are equal in the
    result.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = scratch.keep(texts.mapInArrow(_signatures(shingle), _SIGNATURE))
    same = scratch.keep(equal_sets(signed))
    clusters = _candidate_clusters(of_leaders(signed, same), scratch)
    near = only(texts, clusters.select("id")).dropDuplicates(["id"])
    shingled = shingle_sets(near, shingle).join(clusters, "id")
    load = F.lit(1 / BLOCK_DOCUMENTS) + F.size("shingles") / BLOCK_SHINGLES
    roots = linked_groups(scratch.keep(shingled), load, _confirmed(percent), scratch, disjoint=True)
    return groups_of_all(signed, same, roots, id_col)


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents left when one of each near-duplicate group stays; rows with a null id stay too."""
    dropped = near_duplicates(docs, id_col=id_col, text_col=text_col).where("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, by 4-word shingles at 80 % similarity."""
    return near_duplicates(read_parquet(spark, table_path(tables_dir, "documents")), shingle=4)
