"""The best documents for each of many queries, with the work that queries share done once.

Terms that several queries have in common are mined as shared sets: the two
parts that most queries hold together become a new part, again and again.
That gives a graph whose nodes add up the scores of their two children, so a
shared set is added up once for a block of documents and every query that
holds it takes the sum from there.  Queries are handled in blocks of bounded
size, documents in slices; each task keeps only the best documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch, Shared
from refinery.llm.text import ALNUM, list_column, slices, words
from refinery.sources.tables import read_parquet, table_path

#: Queries, and their terms, that one pass over the documents answers.
BLOCK_QUERIES = 2_000
BLOCK_TERMS = 200_000
#: Sums that a task holds at once.
_CELLS = 8_000_000

RANKED_SEARCH_SQL = r"""
WITH terms(text, term) AS (
  SELECT text, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))
  FROM (SELECT text FROM documents UNION SELECT text FROM benchmark)
),
counts AS (SELECT text, term, count(*) AS tf FROM terms GROUP BY ALL),
held AS (SELECT doc_id AS id, term, tf FROM documents JOIN counts USING (text)),
asked AS (SELECT item_id, term, tf AS repeats FROM (SELECT DISTINCT item_id, text FROM benchmark) JOIN counts USING (text)),
lengths AS (SELECT id, CAST(sum(tf) AS BIGINT) AS n FROM held GROUP BY id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM held, total GROUP BY term, docs
),
scores AS (
  SELECT item_id, held.id AS doc_id,
         CAST(sum(repeats * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total.terms)))) AS BIGINT) AS score
  FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths ON lengths.id = held.id, total
  GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each query, and how often it repeats them."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            found = words(batch.column(1)[a:b], ALNUM)
            order = np.lexsort((found.hashes, found.row))
            hashes, row = found.hashes[order], found.row[order]
            first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][: len(row)])
            repeats = np.diff(np.r_[first, len(row)]).astype(np.int64)
            yield pa.record_batch(
                [batch.column(0)[a:b], list_column(hashes[first], row[first], b - a), list_column(repeats, row[first], b - a)],
                names=["query", "terms", "repeats"],
            )


def _occurrences(vocabulary: Shared):
    """Length of each document, and the asked terms in it with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.load()
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = words(batch.column(1)[a:b], ALNUM)
                term = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                asked = known[term] == found.hashes
                cells, tf = np.unique(found.row[asked] * len(known) + term[asked], return_counts=True)
                row = cells // len(known)
                yield pa.record_batch(
                    [
                        batch.column(0)[a:b],
                        pa.array(found.counts),
                        list_column(cells % len(known), row, b - a),
                        list_column(tf.astype(np.int64), row, b - a),
                    ],
                    names=["id", "n", "terms", "tf"],
                )

    return read


@dataclass
class SumGraph:
    """How to get every query's sum from the values of single parts.

    ``rounds`` hold pairs of nodes; each round's sums are new nodes, numbered on.
    ``queries`` are the nodes that remain for each query.
    """

    rounds: list[np.ndarray]
    queries: list[np.ndarray]


def share_sums(parts: list[np.ndarray], n: int) -> SumGraph:
    """Mine parts (numbered below ``n``) that several queries hold together, until no pair is shared."""
    left = [set(p.tolist()) for p in parts]
    rounds, nodes = [], n
    while True:
        held = np.fromiter((x for p in left for x in p), np.int64)
        query = np.repeat(np.arange(len(left)), [len(p) for p in left])
        shared, column, count = np.unique(held, return_inverse=True, return_counts=True)
        often = count > 1
        place = np.cumsum(often) - 1
        kept = often[column]
        shared, column, query = shared[often], place[column[kept]], query[kept]
        table = np.zeros((len(left), len(shared)), np.float32)
        table[query, column] = 1
        together = np.triu(table.T @ table, 1)
        one, other = np.nonzero(together > 1)
        free, pairs = np.ones(len(shared), bool), []
        for k in np.argsort(-together[one, other], kind="stable"):
            if free[one[k]] and free[other[k]]:
                free[[one[k], other[k]]] = False
                pairs.append((one[k], other[k]))
        if not pairs:
            return SumGraph(rounds, [np.array(sorted(p), np.int64) for p in left])
        for a, b in pairs:
            for q in np.flatnonzero(table[:, a] * table[:, b]):
                left[q] -= {int(shared[a]), int(shared[b])}
                left[q].add(nodes)
            nodes += 1
        rounds.append(shared[np.array(pairs)])


@dataclass
class _Plan:
    """A block of queries: the term and repeats behind each part, and the graph that adds parts up."""

    ids: np.ndarray
    term: np.ndarray
    repeats: np.ndarray
    graph: SumGraph
    weights: np.ndarray
    docs: int
    length: int
    top: int


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _scored(shared: Shared):
    """The best documents of a partition for each query."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan: _Plan = shared.load()
        graph, parts = plan.graph, len(plan.term)
        nodes = parts + sum(len(pairs) for pairs in graph.rounds)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in graph.queries]
        of_term = np.argsort(plan.term, kind="stable")
        first = np.searchsorted(plan.term[of_term], np.arange(len(plan.weights) + 1))
        step = max(1, _CELLS // max(1, nodes))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                block = batch.slice(at, step)
                ids, n = block.column("id").to_numpy(), block.column("n").to_numpy()
                terms, tf = (block.column(c).flatten().to_numpy() for c in ("terms", "tf"))
                doc = np.repeat(np.arange(len(ids)), block.column("terms").value_lengths().to_numpy())
                m = 75 + (25 * n * plan.docs) // max(1, plan.length)
                value = plan.weights[terms] * ((1_000_000_000 * tf) // (1_000 * tf + 12 * m[doc]))
                count = first[terms + 1] - first[terms]
                part = of_term[np.arange(count.sum()) + np.repeat(first[terms] - (np.cumsum(count) - count), count)]
                sums = np.zeros((nodes, len(ids)), np.int64)
                sums[part, np.repeat(doc, count)] = np.repeat(value, count) * plan.repeats[part]
                node = parts
                for pairs in graph.rounds:
                    np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[node : node + len(pairs)])
                    node += len(pairs)
                for q, held in enumerate(graph.queries):
                    total = sums[held].sum(axis=0)
                    scores, docs = best[q]
                    hit = np.flatnonzero(total >= (scores[-1] if len(scores) == plan.top else 1))
                    if len(hit):
                        best[q] = _best(np.r_[scores, total[hit]], np.r_[docs, ids[hit]], plan.top)
        sizes = [len(scores) for scores, _ in best]
        yield pa.record_batch(
            [
                pa.array(np.repeat(plan.ids, sizes)),
                pa.array(np.concatenate([docs for _, docs in best])),
                pa.array(np.concatenate([scores for scores, _ in best])),
            ],
            names=["query", "doc", "score"],
        )

    return score


def _plan(block: pa.Table, vocabulary: np.ndarray, df: np.ndarray, docs: int, length: int, top: int) -> _Plan:
    lists = block["terms"].combine_chunks()
    term = np.searchsorted(vocabulary, lists.flatten().to_numpy().view(np.uint64))
    cells = np.stack([term, block["repeats"].combine_chunks().flatten().to_numpy()])
    parts, part = np.unique(cells, axis=1, return_inverse=True)
    held = np.split(part.reshape(-1), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(k) + 1))) for k in df], np.int64)
    graph = share_sums(held, parts.shape[1])
    return _Plan(block["query"].to_numpy(), parts[0], parts[1], graph, weights, docs, length, top)


def _top(found: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    top: int = 20,
    id_col: str = "doc_id",
    query_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``(query_col, rank, id_col, score)`` of the ``top`` documents with a score above 0 for each query.

    Terms are runs of ASCII letters, digits and non-ASCII characters,
    lower-cased in A-Z.  A term counts more the fewer documents hold it, and
    the more often a document repeats it for its length; equal scores go by
    the smaller id.  Null and empty texts hold no terms: such queries get no
    rows, such documents are never found.  Documents without an id count in
    the statistics only.  Rows that repeat a document's id are ranked each for
    itself; rows that repeat a query and its text are answered once.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ranked-search")
    asked = queries.select(F.col(query_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    asked = asked.withColumn("query", F.xxhash64("text"))
    counted = asked.select("query", "text").dropDuplicates(["query"]).mapInArrow(
        _counted, "query long, terms array<long>, repeats array<long>"
    )
    counted = scratch.keep(counted.where(F.size("terms") > 0))
    load = counted.agg(F.count("*") / BLOCK_QUERIES + F.coalesce(F.sum(F.size("terms")), F.lit(0)) / BLOCK_TERMS)
    blocks = math.ceil(load.first()[0])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = spark.createDataFrame([], "query long, doc long, score long")
    for number in range(blocks):
        block = counted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).toArrow()
        if not block.num_rows:
            continue
        vocabulary = np.unique(block["terms"].combine_chunks().flatten().to_numpy().view(np.uint64))
        held = scratch.keep(
            texts.mapInArrow(_occurrences(Shared(spark, vocabulary)), "id long, n long, terms array<long>, tf array<long>")
        )
        total, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = count
        plan = Shared(spark, _plan(block, vocabulary, df, total, length, top))
        hits = held.where("id is not null").mapInArrow(_scored(plan), "query long, doc long, score long")
        found = found.unionByName(hits)
    part = F.pmod(F.xxhash64("doc"), F.lit(64))
    ranked = _top(_top(found.withColumn("part", part), ["query", "part"], top).drop("rank"), ["query"], top)
    return asked.select(query_col, "query").join(ranked, "query").select(
        query_col, "rank", F.col("doc").alias(id_col), "score"
    )


def best_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents of the corpus closest to each benchmark item."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return search(docs, read_parquet(spark, table_path(tables_dir, "benchmark")))
