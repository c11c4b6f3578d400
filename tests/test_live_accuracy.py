"""Streamed predictions matched with grades that arrive on their own."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refinery.functions.wine import measurements_json
from refinery.plans.wine import load_halves, read_samples, train_grade_model
from refinery.sources.topics import Topic, envelope, publish
from refinery.streaming.live_accuracy import ACCURACY_SCHEMA, PAIR_SCHEMA, run_live_accuracy
from refinery.streaming.runner import newest_version
from refinery.streaming.wine import Workspace


def _send(samples, topic, value):
    key = F.encode(F.col("sample_id").cast("string"), "UTF-8")
    publish(samples.coalesce(1).select(*envelope(topic.name, key, value)), topic)


def test_samples_count_once_in_any_order_and_after_restarts(spark, tables, workdir):
    samples = read_samples(spark, tables)
    trained = train_grade_model(spark, samples, workdir, num_trees=5, max_depth=5)
    holdout = trained.holdout.collect()
    held_out = samples.join(trained.holdout.select("sample_id"), "sample_id", "left_semi")
    even, odd = held_out.where("sample_id % 2 = 0"), held_out.where("sample_id % 2 = 1")
    measured, tasted = (Topic(n, path=os.path.join(workdir, n), max_files_per_trigger=1) for n in ("measured", "tasted"))
    measurements, grade = F.encode(measurements_json(), "UTF-8"), F.encode(F.to_json(F.struct("quality")), "UTF-8")
    model = load_halves(trained.preprocessor_path, trained.classifier_path)
    ws = Workspace(os.path.join(workdir, "run"))

    _send(even, measured, measurements)
    _send(odd, tasted, grade)
    run_live_accuracy(spark, measured, tasted, model, ws)
    # Made-up broken messages, which name a sample but can't be read.
    _send(odd, measured, F.encode(F.lit("{"), "UTF-8"))
    _send(even, tasted, F.encode(F.lit("good"), "UTF-8"))
    _send(held_out, measured, measurements)
    _send(even, tasted, grade)
    run_live_accuracy(spark, measured, tasted, model, ws)
    _send(held_out, tasted, grade)
    counts, accuracy = run_live_accuracy(spark, measured, tasted, model, ws)

    got = {(r.quality, r.prediction): r.samples for r in newest_version(spark, counts, PAIR_SCHEMA).collect()}
    assert got == Counter((r.quality, r.prediction) for r in holdout)
    shown = spark.read.schema(ACCURACY_SCHEMA).parquet(accuracy).orderBy(F.desc("version")).first()
    assert shown.rows == len(holdout)
    assert shown.accuracy == pytest.approx(sum(r.quality == r.prediction for r in holdout) / len(holdout))
