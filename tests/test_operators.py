"""Small hand-made cases for the operators, including nulls, ties and hot keys."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import  profiling, quantiles, summaries
from refinery.operators.cleaning import clamp_negative, latest_version
from refinery.sources.tables import clustered_rewrite, overwrite_layer
from refinery.workspace import contains


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (7.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clamp_negative("x")).collect()] == [0.0, 0.0, 7.0, None]


def test_latest_version_null_purchase_is_earliest_and_null_keys_group(spark):
    t = dt.datetime
    rows = [
        (1, None, t(2026, 1, 5), "a"),
        (1, t(2020, 1, 1), t(2026, 1, 1), "b"),
        (2, t(2021, 1, 1), t(2026, 1, 1), "c"),
        (2, t(2021, 1, 1), t(2026, 1, 2), "d"),
        (None, t(2022, 1, 1), t(2026, 1, 1), "e"),
        (None, t(2023, 1, 1), t(2026, 1, 1), "f"),
    ]
    df = spark.createDataFrame(rows, "k long, lp timestamp_ntz, ia timestamp_ntz, v string")
    got = {r["k"]: r["v"] for r in latest_version(df, "k", ["lp", "ia"]).collect()}
    assert got == {1: "b", 2: "d", None: "f"}


def test_latest_version_hot_key_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(0 if i % 3 == 0 else i, rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, lp long, ia long")
    expected = {}
    for k, lp, ia in rows:
        if k not in expected or (lp, ia) > expected[k]:
            expected[k] = (lp, ia)
    for parts in (1, 13):
        got = {r["k"]: (r["lp"], r["ia"]) for r in latest_version(df.repartition(parts), "k", ["lp", "ia"]).collect()}
        assert got == expected


def _discrete_quantile(values, p):
    vs = sorted(values)
    need = math.ceil(p * len(vs))
    return vs[max(need, 1) - 1]


def test_exact_quantiles_match_brute_force_with_ties(spark):
    rnd = random.Random(3)
    a = [rnd.choice([0.0, 0.0, 0.0, rnd.lognormvariate(8, 2)]) for _ in range(4000)]
    b = [float(rnd.randint(0, 20)) for _ in range(4000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(11)
    out = {r["column_name"]: r for r in quantiles.exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]).collect()}
    for name, values in (("a", a), ("b", b)):
        assert out[name]["n_values"] == len(values)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert out[name][col] == _discrete_quantile(values, p)


def test_selection_narrows_by_histograms(spark):
    rnd = random.Random(5)
    values = [rnd.random() * 1000 for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in values], "column_name string, value double").repartition(6)
    wanted = [("x", 1), ("x", 1234), ("x", 5000)]
    got = quantiles.select_ranks(df, wanted, accuracy=50, final_rows=20)
    assert got == [sorted(values)[r - 1] for _, r in wanted]


def test_exact_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "a double, b double")
    row = {r["column_name"]: r for r in quantiles.exact_quantiles(df, ["a", "b"], [0.25, 0.75]).collect()}
    assert row["a"]["n_values"] == 0 and row["a"]["q25"] is None
    assert row["b"]["q25"] == 1.0 and row["b"]["q75"] == 2.0


def test_frequency_index_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "v string")
    got = {r["value"]: r["idx"] for r in summaries.frequency_index(df, ["v"]).collect()}
    assert got == {"c": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}


def test_late_versions_match_brute_force(spark):
    rnd = random.Random(2)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        key = 0 if i % 2 == 0 else rnd.randint(1, 40)
        rows.append((key, base + dt.timedelta(minutes=7 * i), base - dt.timedelta(days=rnd.randint(0, 300))))
    df = spark.createDataFrame(rows, "k long, ia timestamp_ntz, lp timestamp_ntz")
    flagged = profiling.late_versions(df, "k", "ia", "lp", bucket_seconds=1800).collect()
    got = {(r["k"], r["ia"]): r["late"] for r in flagged}
    for k, ia, lp in rows:
        late = any(k2 == k and ia2 < ia and lp2 > lp for k2, ia2, lp2 in rows)
        assert got[(k, ia)] == late


def test_column_profile_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "A"), (2, "a")], "x long, s string")
    got = {r["column_name"]: tuple(r)[1:] for r in profiling.column_profile(df).collect()}
    assert got == {"x": (4, 1, 2), "s": (4, 1, 2)}


def test_column_profile_of_odd_numbers_and_no_rows(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0.0, ""), (-0.0, " "), (nan, None), (nan, None), (None, None)], "d double, s string")
    expected = {("d", 5, 1, 2), ("s", 5, 3, 2)}
    assert {tuple(r) for r in profiling.column_profile(df).collect()} == expected
    none = profiling.column_profile(df.where("false")).collect()
    assert {tuple(r) for r in none} == {("d", 0, 0, 0), ("s", 0, 0, 0)}


@pytest.mark.parametrize("num_files", [1, 3])
def test_clustered_rewrite_disjoint_ranges(spark, workdir, num_files):
    cities = ["NY", "LA", "Chicago", "Houston", "Phoenix", "ny", None]
    df = spark.createDataFrame([(cities[i % 7], i) for i in range(700)], "city string, n int")
    target = os.path.join(workdir, "clustered")
    clustered_rewrite(df, target, "city", num_files=num_files)
    out = spark.read.parquet(target)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, df.collect()))
    ranges = (
        out.groupBy(F.col("_metadata.file_name").alias("f"))
        .agg(F.min("city").alias("lo"), F.max("city").alias("hi"), F.count_if(F.col("city").isNull()).alias("nulls"),
             F.count("*").alias("n"))
        .collect()
    )
    keyed = sorted((r["lo"], r["hi"]) for r in ranges if r["lo"] is not None)
    for (lo1, hi1), (lo2, hi2) in zip(keyed, keyed[1:]):
        assert hi1 < lo2
    for r in ranges:
        assert r["nulls"] in (0, r["n"])


def test_overwrite_refuses_its_own_input(spark, workdir):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        overwrite_layer(df, workdir, sources=[os.path.join(workdir, "landing.parquet")])
    with pytest.raises(ValueError):
        clustered_rewrite(df, workdir, "x", num_files=1, source=workdir)


def test_path_containment():
    assert contains("/a/b", "/a/b/c.parquet")
    assert contains("file:/a/b", "/a/b")
    assert not contains("/a/b", "/a/bc")
    assert not contains("hdfs://n1/a", "hdfs://n2/a/b")


def test_daily_upserts_resume_and_rerun(spark, workdir):
    from refinery.plans import customers

    t = dt.datetime
    rows = [
        (1, 30, 10.0, "NY", t(2025, 1, 1), "Books", 4, t(2026, 1, 1, 9)),
        (1, 31, -5.0, "LA", t(2025, 6, 1), None, None, t(2026, 1, 2, 9)),
        (1, 29, 7.0, "NY", t(2024, 1, 1), "Home", 2, t(2026, 1, 3, 9)),
        (2, 40, 20.0, "LA", None, "Home", 5, t(2026, 1, 1, 10)),
        (2, 41, 21.0, "LA", t(2020, 1, 1), "Home", 5, t(2026, 1, 3, 10)),
        (None, 50, 1.0, None, t(2023, 1, 1), "Toys", 1, t(2026, 1, 2, 11)),
    ]
    landing = spark.createDataFrame(rows, customers.LANDING_SCHEMA)
    root = os.path.join(workdir, "upserts")
    first_two = landing.where(F.col("ingested_at") < F.lit("2026-01-03").cast("timestamp_ntz"))
    customers.apply_daily_upserts(spark, first_two, root)
    state = customers.apply_daily_upserts(spark, landing, root)
    again = customers.apply_daily_upserts(spark, landing, root)
    assert again == state
    log = spark.read.parquet(os.path.join(root, "applied_batches")).collect()
    assert sorted(r["batch_date"].isoformat() for r in log) == ["2026-01-01", "2026-01-02", "2026-01-03"]
    silver = {r["user_id"]: r for r in customers.silver_from_state(spark, state).collect()}
    assert silver[1]["city"] == "LA" and silver[1]["income"] == 0.0
    assert silver[1]["product_category"] == "Unknown" and silver[1]["satisfaction_score"] == 3
    assert silver[2]["age"] == 41
    assert silver[None]["product_category"] == "Toys"
    batch = {r["user_id"]: tuple(r) for r in customers.refine_silver(landing).collect()}
    assert {k: tuple(v) for k, v in silver.items()} == batch


def test_generated_customers_are_partition_independent(spark):
    from refinery.sources.synthetic import CATEGORIES, CITIES, generate_customers

    one = generate_customers(spark, 5000, num_partitions=1).collect()
    many = generate_customers(spark, 5000, num_partitions=7).collect()
    assert sorted(one) == sorted(many)
    assert {r["city"] for r in one} == set(CITIES)
    assert {r["product_category"] for r in one} == set(CATEGORIES)
    assert min(r["age"] for r in one) == 18 and max(r["age"] for r in one) == 64
    assert {r["satisfaction_score"] for r in one} == {1, 2, 3, 4, 5}
    incomes = np.array([r["income"] for r in one])
    assert abs(incomes.mean() - 50000) < 1000 and abs(incomes.std() - 15000) < 1000
    by_id = sorted(one, key=lambda r: r["user_id"])
    assert by_id[1]["last_purchase"] - by_id[0]["last_purchase"] == dt.timedelta(hours=1)


def test_gold_file_ranges_are_disjoint(spark, small_tables, workdir):
    from refinery.plans import customers

    ranges = customers.gold_file_ranges(spark, small_tables, workdir).collect()
    gold = customers.read_layer(spark, os.path.join(workdir, "gold"))
    assert sum(r["rows"] for r in ranges) == gold.count()
    for r in ranges:
        assert r["null_city_rows"] in (0, r["rows"])
    keyed = sorted((r["min_city"], r["max_city"]) for r in ranges if r["min_city"] is not None)
    for (_, hi), (lo, _) in zip(keyed, keyed[1:]):
        assert hi < lo


def test_approximate_reach_within_bound(spark, tables):
    from refinery.plans import customers

    approx = {
        (r["city"], r["product_category"]): r["approx_users"]
        for r in customers.segment_distinct_users_approx(spark, tables).collect()
    }
    exact = {
        (r["city"], r["product_category"]): r["n"]
        for r in customers.read_landing(spark, tables)
        .groupBy("city", "product_category")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n), key
