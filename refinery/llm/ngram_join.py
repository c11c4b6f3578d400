"""Documents whose n-gram sets are nearly equal, found by a join over a prefix tree.

A set is cut into parts by the hashes of its n-grams.  Two sets that are similar
enough differ in a limited number of n-grams, hence of parts, so they have some
whole parts in common.  Documents with an equal part form a cluster; one whose
parts are all its own is in none.  Sets of about the same size have the same
number of parts, and those near the upper border also post the parts of the next size.

Within a cluster the sets are stored in a prefix tree.  It is traversed once
for all documents: what a document has in common with a path is counted once
for all sets that begin with that path, and a document leaves a subtree when
the remaining lengths there can no longer make the sets similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.comparisons import equal_sets, groups_of_all, linked_groups, of_leaders_in_place
from refinery.llm.components import connected_components, with_roots
from refinery.llm.storage import only, Scratch
from refinery.llm.text import gram_hash, list_column, runs, set_sums, shingle_sets, shingles, slices, SPACED
from refinery.sources.tables import read_parquet, table_path

#: Documents and n-grams that one task compares on average.
TREE_DOCUMENTS = 2_000
TREE_SHINGLES = 1_000_000
#: The largest set of a size class is at most so many times as large as the smallest.
CLASS_WIDTH = 1.4
_POSTED = "id long, n_shingles long, set_a long, set_b long, parts array<long>"


def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each class its smallest size, the most parts in which two similar sets differ, and the number of parts.

    A class has so many parts that few are empty even in its smallest sets, beyond those that may differ.
    """
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * CLASS_WIDTH)))
    least, most = np.array(sizes[:-1]), np.array(sizes[1:]) - 1
    differ = 2 * most * (100 - percent) // (100 + percent)
    parts = differ + 2.0
    for _ in range(30):
        parts = np.minimum(differ + 2 + parts * np.exp(-least / parts), differ + 2 + 2 * most)
    return least, differ, parts.astype(np.int64)


def _largest_parts(
    hashes: np.ndarray, row: np.ndarray, kind: np.ndarray, differ: np.ndarray, parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the largest parts of each set, one more than may differ, and the sets' rows.

    ``kind`` is the class whose parts each row posts, -1 for none.  Equal parts have the same place in
    the order of any set, so the largest one that two sets have in common is posted by both.
    """
    inside = kind[row] >= 0
    hashes, row = hashes[inside], row[inside]
    count = np.where(kind >= 0, parts[kind], 0)
    first = np.cumsum(count) - count
    part = (hashes % count[row].astype(np.uint64)).astype(np.int64)
    cell, cells = first[row] + part, count.sum()
    size = np.bincount(cell, minlength=cells)
    # Sums of 64-bit hashes, by halves, which floating-point numbers hold exactly.
    halves = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    low, high = (np.bincount(cell, half, cells).astype(np.uint64) for half in halves)
    row = np.repeat(np.arange(len(kind)), count)
    place = np.arange(cells) - first[row]
    keys = gram_hash([low + (high << np.uint64(32)), kind[row].astype(np.uint64), place.astype(np.uint64)])
    order = np.lexsort((keys, -size, row))
    order = order[place <= differ[kind[row]]]
    return keys[order], row[order]


def _posted(shingle: int, percent: int):
    """The parts by which each set meets others, beside its size and sums that tell it from different ones."""
    least, differ, parts = _size_classes(percent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a, b in slices(texts):
                hashes, row = shingles(texts[a:b], shingle, SPACED)
                counts = np.bincount(row, minlength=b - a)
                own, last = (np.searchsorted(least, n, side="right") - 1 for n in (counts, counts * 100 // max(1, percent)))
                found = []
                for further in range(int((last - own).max()) + 1):
                    kind = np.where((own >= 0) & (own + further <= last), own + further, -1)
                    kind[differ[kind] == 0] = -1  # only equal sets are similar there
                    found.append(_largest_parts(hashes, row, kind, differ, parts))
                keys, rows = (np.concatenate(column) for column in zip(*found, strict=True))
                order = np.argsort(rows, kind="stable")
                yield pa.record_batch(
                    [
                        batch.column(0)[a:b],
                        pa.array(counts),
                        *set_sums(hashes, row, b - a),
                        list_column(keys[order], rows[order], b - a),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "parts"],
                )

    return post


class PrefixTree:
    """Sets in a prefix tree, the members that most sets hold first.

    ``values`` are the sets' members, ``row`` (ascending) the set each belongs to.
    """

    def __init__(self, values: np.ndarray, row: np.ndarray, n: int):
        _, member, count = np.unique(values, return_inverse=True, return_counts=True)
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
        shared = count[member] > 1  # the others match no other set
        rank, row = rank[member[shared]], row[shared]
        order = np.argsort(rank, kind="stable")
        self._holders = row[order]
        self._held = np.searchsorted(rank[order], np.arange(len(count) + 1))
        order = np.lexsort((rank, row))
        paths = np.split(rank[order].astype(">u4"), np.searchsorted(row[order], np.arange(1, n)))
        self.sets = np.array(sorted(range(n), key=lambda k: paths[k].tobytes()), np.int64)
        self._paths = [paths[k].astype(np.int64) for k in self.sets]
        self._lengths = np.array([len(path) for path in self._paths])
        self._common = np.zeros(n + 1, np.int64)
        for k in range(1, n):
            one, other = self._paths[k - 1], self._paths[k]
            m = min(len(one), len(other))
            apart = one[:m] != other[:m]
            self._common[k] = apart.argmax() if apart.any() else m

    def _overlap(self, members: np.ndarray) -> np.ndarray:
        """How many of the members each set holds."""
        first, counts = self._held[members], self._held[members + 1] - self._held[members]
        at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        return np.bincount(self._holders[at], minlength=len(self.sets))

    def similar(self, scale: int, least: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with all those where ``scale * overlap`` reaches the sum of both sets' ``least``."""
        n = len(self.sets)
        wanted = least[self.sets]
        todo = [(0, n, 0, np.arange(n), np.zeros(n, np.int64))]
        while todo:
            start, stop, depth, active, overlap = todo.pop()
            below = self._common[start + 1 : stop]
            end = int(below.min()) if len(below) else int(self._lengths[start])
            if end > depth:
                overlap = overlap + self._overlap(self._paths[start][depth:end])[active]
            rest = (self._lengths[start:stop] - end).max()
            able = scale * (overlap + rest) >= least[active] + wanted[start:stop].min()
            active, overlap = active[able], overlap[able]
            if not len(active):
                continue
            while start < stop and self._lengths[start] == end:
                yield int(self.sets[start]), active[scale * overlap >= least[active] + wanted[start]]
                start += 1
            if start < stop:
                cuts = start + 1 + np.flatnonzero(self._common[start + 1 : stop] == end)
                for a, b in zip([start, *cuts], [*cuts, stop], strict=True):
                    todo.append((int(a), int(b), end, active, overlap))


def _joined(scale: int):
    """The group of every document in a task's clusters, by a prefix tree for each cluster."""

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cluster", "ascending"), ("id", "ascending")]).combine_chunks()
        ids = group["id"].to_numpy()
        lists = group["shingles"].chunk(0)
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        least = group["least"].to_numpy()
        clusters = group["cluster"].to_numpy()
        fresh = np.r_[True, (ids[1:] != ids[:-1]) | (clusters[1:] != clusters[:-1])]
        label = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]  # rows that repeat an id belong together
        starts = runs(clusters)
        for a, b in zip(starts, np.r_[starts[1:], len(ids)], strict=True):
            row = np.repeat(np.arange(b - a), np.diff(bounds[a : b + 1]))
            own = label[a:b]
            for which, partners in PrefixTree(values[bounds[a] : bounds[b]], row, b - a).similar(scale, least[a:b]):
                met = np.unique(own[[which, *partners]])
                if len(met) > 1:
                    own[np.isin(own, met)] = met[0]
        moved = fresh & (ids[label] != ids)
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return join


def _clusters(leaders: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, cluster)`` of documents connected by equal parts of their sets."""
    posts = leaders.select("id", F.explode("parts").alias("key"))
    first = F.min("id").over(Window.partitionBy("key"))
    links = posts.select(F.col("id").alias("a"), first.alias("b")).where("a <> b")
    return scratch.keep(with_roots(connected_components(links, scratch)))


def similar_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document with the documents that similarity links connect it to.

    Two documents are linked when their sets of lower-cased ``shingle``-word
    sequences have ``100 * intersection >= percent * union``; a text of fewer
    words counts as one sequence.  Returns ``id_col``, ``n_shingles`` (set
    size), ``component_id`` (the smallest id that links reach) and ``kept``
    (true for that document).  Null, empty and blank texts have no sequences
    and no links; an empty table gives no rows; rows that repeat an id are equal
    in the result.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    posted = scratch.keep(texts.mapInArrow(_posted(shingle, percent), _POSTED))
    same = scratch.keep(equal_sets(posted))
    clusters = _clusters(of_leaders_in_place(posted, same, scratch), scratch)
    sets = shingle_sets(only(texts, clusters.select("id")), shingle).where(F.size("shingles") > 0).join(clusters, "id")
    sets = scratch.keep(sets.withColumn("least", percent * F.size("shingles").cast("long")))
    load = F.lit(1 / TREE_DOCUMENTS) + F.size("shingles") / TREE_SHINGLES
    roots = linked_groups(sets, load, _joined(100 + percent), scratch, disjoint=True)
    return groups_of_all(posted, same, roots, id_col)


def similar_corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of corpus documents whose sets of 3-word sequences are at least 90 % equal."""
    return similar_documents(read_parquet(spark, table_path(tables_dir, "documents")), shingle=3, percent=90)
