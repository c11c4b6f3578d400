"""The whole preparation of a made-up corpus, stage by stage and in one run."""

from __future__ import annotations

import os
import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus(spark, folder):
    """Clean documents in two invented languages, then one odd or unwanted document per id from 200 on."""
    rng = random.Random(6)
    kinds = {"aa": ["ka", "to", "mi", "ru", "le"], "bb": ["sch", "ein", "ung", "ö", "pf"]}

    def text(lang, n=60):
        return " ".join("".join(rng.choices(kinds[lang], k=rng.randint(2, 4))) for _ in range(n))

    clean = {k: text("aa" if k % 2 else "bb") for k in range(200)}
    passage = text("aa", 14)
    odd = {
        200: None, 201: "", 202: "12 34", 203: clean[3], 204: clean[7].upper(), 205: f"{clean[5]} {text('aa', 1)}",
        206: f"{text('aa', 30)} {passage} {text('aa', 30)}",
    }
    rows = [
        (k, t, ("aa" if k % 2 else "bb") if k < 200 else None, ["x", "y", None][k % 3], len(t or ""))
        for k, t in (clean | odd).items()
    ]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_stages_drop_what_they_should_and_nothing_else(spark, workdir):
    docs = _corpus(spark, workdir)
    clean, columns = set(range(200)), docs.columns
    stages = dict(corpus_pipeline.STAGES)
    left = {"language_id": clean | {203, 204, 205, 206}, "near_duplicates": clean | {206}, "decontamination": clean}
    for name, ids in left.items():
        docs = stages[name](spark, docs, workdir)
        assert docs.columns == columns
        docs.write.parquet(os.path.join(workdir, name))
        docs = spark.read.parquet(os.path.join(workdir, name))
        assert sorted(r.doc_id for r in docs.collect()) == sorted(ids), name
    done = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in done} <= clean and {r.shard for r in done} <= set(range(corpus_pipeline.SHARDS))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in done)


def test_no_documents_give_no_shards(spark, workdir):
    spark.createDataFrame([], DOCS).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
