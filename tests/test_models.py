"""Model properties: PCA against NumPy, forests against baselines, saved equals in-memory."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.functions.wine import MEASUREMENT_COLUMNS
from refinery.plans import customers, wine


def _standardized_matrix(spark, tables):
    rows = wine.complete_measurements(wine.read_samples(spark, tables)).orderBy("sample_id").collect()
    x = np.array([[r[c] for c in MEASUREMENT_COLUMNS] for r in rows])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return [r["sample_id"] for r in rows], z


def test_pca_projection_matches_numpy_up_to_sign(spark, tables):
    ids, z = _standardized_matrix(spark, tables)
    cov = np.cov(z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:6]
    expected = z @ vecs[:, order]
    got_rows = {r["sample_id"]: r for r in wine.wine_pca_projection(spark, tables).collect()}
    got = np.array([[got_rows[i][f"pc{k + 1}"] for k in range(6)] for i in ids])
    for k in range(6):
        sign = np.sign(np.dot(got[:, k], expected[:, k]))
        assert np.allclose(got[:, k] * sign, expected[:, k], atol=1e-8)


def test_pca_variance_matches_eigenvalues(spark, tables):
    _, z = _standardized_matrix(spark, tables)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    rows = sorted(wine.wine_pca_variance(spark, tables).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["explained_variance"] for r in rows] == pytest.approx(list(vals[:6]), rel=1e-8)
    ratios = [r["explained_variance_ratio"] for r in rows]
    assert ratios == pytest.approx(list(vals[:6] / vals.sum()), rel=1e-8)
    assert all(a >= b for a, b in zip(ratios, ratios[1:])) and sum(ratios) <= 1


def test_classifier_beats_majority_and_halves_match_whole(spark, tables, workdir):
    samples = wine.read_samples(spark, tables)
    trained = wine.train_grade_model(spark, samples, workdir, num_trees=40, max_depth=12)
    holdout = trained.holdout.collect()
    labelled = wine.complete_measurements(samples).where(F.col("quality").isNotNull())
    n = labelled.count()
    assert len(holdout) == -(-n * 2 // 10)
    train_grades = {
        r["quality"] for r in labelled.join(trained.holdout.select("sample_id"), "sample_id", "left_anti").collect()
    }
    assert {r["prediction"] for r in holdout} <= train_grades
    accuracy = sum(r["prediction"] == r["quality"] for r in holdout) / len(holdout)
    counts = {}
    for r in labelled.collect():
        counts[r["quality"]] = counts.get(r["quality"], 0) + 1
    assert accuracy > max(counts.values()) / n
    rows = wine.complete_measurements(samples)
    whole = {r["sample_id"]: r["prediction"] for r in wine.score(trained.model, rows).collect()}
    pre = wine.load_model(trained.preprocessor_path)
    clf = wine.load_model(trained.classifier_path)
    split = {r["sample_id"]: int(r["_prediction"]) for r in clf.transform(pre.transform(rows)).collect()}
    assert split == whole


def test_regressor_properties(spark, tables, workdir):
    layers = customers.refine_all(spark, tables, workdir)
    gold = customers.read_layer(spark, layers.gold_clustered)
    first = customers.train_and_record(spark, gold, workdir, runs_path=workdir + "/runs")
    scored = first.predictions.collect()
    labels = [r["average_income"] for r in scored]
    assert all(min(labels) <= r["prediction"] <= max(labels) for r in scored)
    reloaded = customers.load_model(first.model_path).transform(customers.regressor_training_rows(gold))
    again = {(r["city"], r["category"]): r["prediction"] for r in reloaded.collect()}
    assert again == {(r["city"], r["category"]): r["prediction"] for r in scored}
    second = customers.train_and_record(spark, gold, workdir, runs_path=workdir + "/runs")
    assert {(r["city"], r["category"]): r["prediction"] for r in second.predictions.collect()} == again
    runs = spark.read.parquet(first.runs_path).collect()
    assert len({r["run_id"] for r in runs}) == 2
    for r in runs:
        assert r["rmse"] >= 0 and r["r2"] <= 1 and r["num_trees"] == 50 and r["max_depth"] == 5


def test_string_index_matches_the_regressor_vocabulary(spark, tables, workdir):
    from refinery.operators.summaries import frequency_index

    layers = customers.refine_all(spark, tables, workdir)
    gold = customers.read_layer(spark, layers.gold_clustered)
    model = customers.fit_income_model(gold, num_trees=5)
    labels = model.stages[0].labelsArray
    index = frequency_index(gold.where(F.col("city").isNotNull()), ["city", "category"]).collect()
    for column, vocabulary in zip(["city", "category"], labels):
        ours = sorted((r["idx"], r["value"]) for r in index if r["column_name"] == column)
        assert [v for _, v in ours] == list(vocabulary)
