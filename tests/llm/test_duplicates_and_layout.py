"""Near and exact duplicates, shards and source mixing against brute force on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from refinery.llm import exact_duplicates, mixing, near_duplicates, ngram_join, sharding
from refinery.llm.components import connected_components
from refinery.llm.storage import Scratch

DOCS = "doc_id long, text string, source string, id string, size long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: families of edited copies, exact copies, odd texts; the last two columns are clutter."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß-x", "漢字"]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d", "A B  c\nd", "x" * 50_000]
    for size in (6, 40, 120):
        base = [rng.choice(vocabulary) for _ in range(size)]
        texts += [" ".join(base), "\n".join(base), " ".join(base).upper()]
        for edits in (1, 2, 3, 5, 9, 20):
            for _ in range(4):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    sources = ["b", "a", "é", None, "B"]
    return [(k, text, sources[k % 5], "clutter", -1) for k, text in enumerate(texts)]


def _shingles(text, n):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicate_groups_equal_brute_force(spark, rows, n):
    sets = {r[0]: _shingles(r[1], n) for r in rows}
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets
    }
    assert len(got) == len(rows)


def test_large_clusters_are_compared_in_blocks(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, DOCS)
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(near_duplicates, "BLOCK_POSTINGS", 5)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_documents_that_only_share_a_passage_are_not_merged(spark):
    """Made-up texts, each half a common passage: they meet under its coordinates, which are too few."""
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [(k, passage + " " + " ".join(f"d{k}x{j}" for j in range(60))) for k in range(80)]
    docs = spark.createDataFrame([*texts, (90, texts[7][1] + " end")], "doc_id long, text string")
    signed = docs.selectExpr("doc_id AS id", "text").mapInArrow(near_duplicates._signatures(5), near_duplicates._SIGNATURE)
    clusters = near_duplicates._candidate_clusters(signed, Scratch(spark, "test"))
    assert {tuple(r) for r in clusters.collect()} == {(7, 7), (90, 7)}


def test_exact_duplicates_keep_the_longest_copy(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, group in groups.items()
        for _, doc_id in group
    }
    docs = spark.createDataFrame(rows, DOCS).repartition(40)  # more runs than one round merges
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_shards_are_balanced_and_gapless(spark, rows):
    rows = [r for r in rows if len(r[1] or "") < 10_000] * 3
    got = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 4).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    expected = sorted((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == {0, 1, 2, 3} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest + 0.1 * sum(sizes.values()) / 4


def test_shards_can_be_written_and_read_again(spark, rows, workdir):
    docs = sharding.with_shards(spark.createDataFrame(rows, DOCS), 3)
    sharding.write_shards(docs, workdir + "/shards")
    back = spark.read.parquet(workdir + "/shards").select("doc_id", "text").collect()
    assert sorted(map(tuple, back), key=str) == sorted(((r[0], r[1]) for r in rows), key=str)


def test_source_targets_share_out_what_caps_cut_off(spark, rows):
    sizes, rates = mixing.source_rates(spark.createDataFrame(rows, DOCS), [3, 1, 2], share=1.5)
    assert {r.id: r["size"] for r in sizes.collect()} == {
        r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows
    }
    got = {r.name: r for r in rates.collect()}
    order = [*sorted((s for s in got if s is not None), key=lambda s: s.encode()), None]
    weight = {s: [3, 1, 2][k % 3] for k, s in enumerate(order)}
    total = sum(r.source_size for r in got.values())
    assert sum(r.target for r in got.values()) == pytest.approx(1.5 * total)
    level = max(r.target / weight[s] for s, r in got.items())
    for s, r in got.items():
        assert r.target == pytest.approx(min(2 * r.source_size, weight[s] * level))


def test_mix_repeats_documents_by_rate(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (sorted(map(str, mixing.mix(docs, [3, 1, 2], share=1.5).collect())) for _ in range(2))
    assert first == second
    copies = defaultdict(int)
    for row in first:
        copies[row] += 1
    assert max(copies.values()) <= 2


def test_mix_takes_about_the_target_of_each_source(spark):
    rng = random.Random(9)
    made_up = [(k, "w " * rng.randint(1, 80), ["a", "b", "c", None][min(k % 7, 3)], "clutter", 0) for k in range(4000)]
    docs = spark.createDataFrame(made_up, DOCS)
    taken = defaultdict(int)
    for row in mixing.mix(docs, [3, 1, 2], share=1.5).collect():
        taken[row.source] += len(row.text.split())
    _, rates = mixing.source_rates(docs, [3, 1, 2], share=1.5)
    targets = {r.name: (r.target, r.source_size) for r in rates.collect()}
    assert any(abs(target - size) > size / 4 for target, size in targets.values())
    assert all(taken[source] == pytest.approx(target, rel=0.02) for source, (target, _) in targets.items())


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert sharding.with_shards(none, 4).count() == 0
    assert mixing.mix(none, [1], share=1.5).count() == 0


def _near_copies(n, words=60):
    """Made-up copies of one text with a word changed in each; many pairs of copies are less similar than the limit."""
    rng = random.Random(n)
    rows = []
    for k in range(n):
        copy = [f"w{j}" for j in range(words)]
        for _ in range(1 + k % 3):
            copy[rng.randrange(words)] = f"x{rng.randrange(200)}"
        rows.append((k, " ".join(copy)))
    return rows


def _components(sets, percent):
    """Smallest member reachable over links, by comparing every two sets."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {k: find(k) for k in sets}


def test_groups_larger_than_a_task_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_POSTINGS", 30)
    rows = _near_copies(300)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4).collect()
    sets = {k: _shingles(text, 4) for k, text in rows}
    assert {r.doc_id: r.component_id for r in got} == _components(sets, 80)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_equals_brute_force(spark, rows, n, percent):
    sets = {r[0]: _shingles(r[1], n) for r in rows}
    got = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS), shingle=n, percent=percent).collect()
    root = _components(sets, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(k, len(sets[k]), root[k]) for k in sets]


def test_ngram_join_of_groups_larger_than_a_task_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_DOCUMENTS", 25)
    rows = _near_copies(300, words=90)
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=90)
    root = _components({k: _shingles(text, 3) for k, text in rows}, 90)
    assert len(set(root.values())) > 1
    assert {r.doc_id: r.component_id for r in got.collect()} == root


def test_ngram_join_compares_only_documents_with_much_in_common(spark, monkeypatch):
    """Made-up texts, each sharing a quarter with the next one; only the last is a near copy."""
    compared = []

    def linked_groups(members, *args, **kwargs):
        compared.extend(r.id for r in members.select("id").collect())
        return whole(members, *args, **kwargs)

    whole = ngram_join.linked_groups
    monkeypatch.setattr(ngram_join, "linked_groups", linked_groups)
    texts = [(k, " ".join(f"w{k * 150 + j}" for j in range(200))) for k in range(60)]
    docs = spark.createDataFrame([*texts, (90, texts[7][1] + " end")], "doc_id long, text string")
    got = ngram_join.similar_documents(docs, shingle=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in got if not r.kept} == {90: 7}
    assert sorted(compared) == [7, 90]


def test_similarity_joins_of_no_rows_and_repeated_ids(spark):
    for join in (near_duplicates.near_duplicates, ngram_join.similar_documents):
        assert join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
        twice = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (None, None)], "doc_id long, text string")
        assert sorted((r.doc_id or 0, r.component_id) for r in join(twice).collect())[1:] == [(1, 1), (1, 1)]


def test_components_of_stars_are_found_without_a_further_round(spark):
    scratch = Scratch(spark, "stars")
    stars = spark.createDataFrame([(5, 1), (1, 7), (9, 8), (9, 8), (3, 3)], "a long, b long")
    assert {tuple(row) for row in connected_components(stars, scratch).collect()} == {(5, 1), (7, 1), (9, 8)}
    assert scratch._tables == 1
    path = spark.range(20, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in connected_components(path, scratch).collect()} == {(k, 20) for k in range(21, 41)}
