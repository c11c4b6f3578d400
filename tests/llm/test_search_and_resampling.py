"""Ranked search and target resampling against SQL and plain computations; texts made up here are marked as such."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import assert_same_rows, oracle

from refinery.llm import ranked_search, target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up documents: clashing columns, nulls, repeated rows, ties and no letters at all.
ODD_DOCS = [
    (1, "Red fox, red DOG", "x", 5),
    (1, "Red fox, red DOG", "x", 5),
    (2, None, None, None),
    (3, "", "x", 0),
    (4, "... !!", "x", 1),
    (None, "red fox", "x", 1),
    (6, "fox ÉTÉ été 漢字 red", "x", 1),
    (5, "fox ÉTÉ été 漢字 red", "x", 1),
]
ODD_SCHEMA = "doc_id long, text string, query string, score long"


@pytest.mark.parametrize("queries", [2_000, 9])
def test_search_equals_sql(spark, tables, monkeypatch, queries):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", queries)
    got = ranked_search.best_documents_for_benchmark(spark, tables)
    assert_same_rows(got.collect(), oracle(tables, ranked_search.RANKED_SEARCH_SQL))


def test_search_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCS, ODD_SCHEMA)
    items = spark.createDataFrame([("a", "fox ÉTÉ"), ("a", "fox ÉTÉ"), ("b", None), ("c", "zebra")], "item_id string, text string")
    got = ranked_search.search(docs, items, top=3).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in got] == [("a", 1, 5), ("a", 2, 6), ("a", 3, 1)]
    assert got[0].score == got[1].score > got[2].score > 0
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_to_each_query():
    rng = np.random.default_rng(3)
    common = rng.choice(40, 12, replace=False)
    parts = [np.unique(np.r_[rng.choice(common, 8), rng.choice(40, 5)]) for _ in range(60)]
    graph = ranked_search.share_sums(parts, 40)
    values = list(rng.integers(0, 1000, 40))
    for pairs in graph.rounds:
        values += [values[a] + values[b] for a, b in pairs]
    assert [sum(values[k] for k in held) for held in graph.queries] == [sum(values[k] for k in p) for p in parts]
    additions = len(values) - 40 + sum(len(held) for held in graph.queries)
    assert additions < 0.8 * sum(len(p) for p in parts)


def _resampled(docs, target, percent, least_words, order=1):
    """Plain computation of the same draw."""

    def features(text):
        found = WORD.findall((text or "").translate(LOWER))
        grams = [" ".join(found[k : k + n]) for n in range(1, order + 1) for k in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(g.encode()) % 10_000 for g in grams]

    held = {i: features(text) for i, text in docs}
    corpus = Counter(b for _, bs in held.values() for b in bs)
    wanted = Counter(b for text in target for b in features(text)[1])
    every, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    out = {}
    for i, (n, buckets) in held.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * every / ((corpus[b] + 1) * all_wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in held if held[i][0] >= least_words), key=lambda i: (-out[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(able[: percent * len(able) // 100])}
    return {i: (*values, ranks.get(i)) for i, values in out.items()}


@pytest.mark.parametrize("order", [1, 2])
def test_resampling_equals_plain_computation(spark, tables, order):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    target = spark.read.parquet(f"{tables}/benchmark.parquet")
    got = target_resampling.resample(docs, target, order=order).collect()
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected = _resampled(texts, [r.text for r in target.collect()], 10, 20, order)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(texts)


def test_resampling_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_DOCS, ODD_SCHEMA)
    items = spark.createDataFrame([("a", "fox"), ("b", None)], "item_id string, text string")
    got = target_resampling.resample(docs, items, percent=50, least_words=1).collect()
    assert len(got) == len(ODD_DOCS)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert all(r["rank"] is None for r in got if r.doc_id in (None, 2, 3, 4))
    assert target_resampling.resample(docs.limit(0), items).count() == 0
    assert target_resampling.resample(docs, items.limit(0)).count() == len(ODD_DOCS)


def test_cutoff_equals_sorting(spark):
    rng = np.random.default_rng(1)
    keys = sorted((int(c), k) for k, c in enumerate(rng.integers(0, 50, 900)))
    rows = spark.createDataFrame([keys[k] for k in rng.permutation(900)], "cost long, id long").repartition(7).cache()
    for take in (1, 2, 450, 899, 900):
        assert target_resampling.cutoff_key(rows, take) == keys[take - 1]
    rows.unpersist()
