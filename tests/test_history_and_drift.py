"""Segment history, monthly retraining, the clean topic and measurement drift."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from conftest import assert_same_rows, oracle
from pyspark.sql import functions as F

from refinery.functions.wine import MEASUREMENT_COLUMNS
from refinery.operators import messages as msg
from refinery.operators.distances import distribution_distances
from refinery.plans import customers, drift, wine
from refinery.sources.topics import Topic, carried, read_topic
from refinery.streaming import wine as streams


def test_version_history_with_copies_and_missing_values(spark, workdir):
    t = dt.datetime
    rest = (30, 10.0, "NY")
    rows = [
        (1, *rest, None, "Books", 4, t(2026, 1, 1, 9)),
        (1, *rest, t(2025, 6, 1), "Books", 4, t(2026, 1, 1, 9, 30)),
        (1, *rest, t(2025, 5, 1), "Books", 4, t(2026, 1, 2, 9)),  # older than what landed before
        (1, *rest, t(2025, 6, 1), "Books", 4, t(2026, 1, 3, 9)),  # as new
        (None, *rest, t(2025, 1, 1), None, None, t(2026, 1, 1, 9)),
        (None, *rest, t(2025, 2, 1), "Toys", 1, t(2026, 1, 5, 9)),
        (2, None, None, None, None, None, None, t(2026, 1, 1, 9)),
    ]
    landed = spark.createDataFrame(rows + rows[1:] + rows[4:], customers.LANDING_SCHEMA)
    landed.write.parquet(os.path.join(workdir, "customer_landing.parquet"))
    got = customers.customer_version_history(spark, workdir).select("user_id", "valid_from", "valid_to").collect()
    assert_same_rows(got, [
        (1, t(2026, 1, 1, 9), t(2026, 1, 1, 9, 30)),
        (1, t(2026, 1, 1, 9, 30), t(2026, 1, 3, 9)),
        (1, t(2026, 1, 3, 9), None),
        (None, t(2026, 1, 1, 9), t(2026, 1, 5, 9)),
        (None, t(2026, 1, 5, 9), None),
        (2, t(2026, 1, 1, 9), None),
    ])


def _batches(spark, tables, workdir, parts):
    """The captured topic as several files, in an order unlike that of the offsets."""
    messages = spark.read.parquet(os.path.join(tables, "wine_messages.parquet"))
    staged = os.path.join(workdir, "staged")
    messages.repartition(parts, F.xxhash64("offset", "partition")).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def test_clean_topic_has_each_delivery_once_after_a_restart(spark, small_tables, workdir):
    files = _batches(spark, small_tables, workdir, 4)
    landed = os.path.join(workdir, "landed")
    os.makedirs(landed)
    ws = streams.Workspace(os.path.join(workdir, "run"))
    source = Topic("raw", path=landed, max_files_per_trigger=1)
    for some in (files[:2], files[2:], []):
        for file in some:
            shutil.copy(file, landed)
        out = streams.run_cleaning(spark, source, ws)
    got = read_topic(spark, out).select("key", "value", *(carried(c) for c in ("topic", "partition", "offset"))).collect()
    raw = spark.read.parquet(os.path.join(small_tables, "wine_messages.parquet"))
    valid = {(r.topic, r.partition, r.offset) for r in msg.decode_raw(raw).collect()}
    bytes_of = {(r.topic, r.partition, r.offset): (bytes(r.key), bytes(r.value or b"")) for r in raw.collect()}
    sets = {(*place[:2], *bytes_of[place]) for place in valid}
    assert sorted((t, int(p), bytes(k), bytes(v)) for k, v, t, p, _ in got) == sorted(sets)
    assert all(bytes_of[t, int(p), int(o)] == (bytes(k), bytes(v)) for k, v, t, p, o in got)
    assert len(sets) < len(valid)


def _distance(ours, theirs):
    """Largest difference in running share, tried at every value of either side."""
    points = np.unique(np.r_[ours, theirs])
    return max(abs((ours <= x).mean() - (theirs <= x).mean()) for x in points)


def test_drift_equals_plain_computation(spark, small_tables):
    got = {(r.day, r.measurement): r for r in drift.daily_measurement_drift(spark, small_tables).collect()}
    raw = spark.read.parquet(os.path.join(small_tables, "wine_messages.parquet"))
    days = raw.select("topic", "partition", "offset", F.to_date("timestamp").alias("day"))
    decoded = msg.decode_raw(raw).join(days, ["topic", "partition", "offset"]).toPandas()
    samples = wine.read_samples(spark, small_tables).toPandas()
    assert len(got) == 11 * decoded.day.nunique()
    for day, rows in decoded.groupby("day"):
        for c in MEASUREMENT_COLUMNS:
            row, known = got[day, c], samples[c].dropna().to_numpy()
            assert (row.messages, row.samples) == (len(rows), len(known))
            assert row.distance == pytest.approx(_distance(rows[c].to_numpy(), known))
            assert row.message_mean == pytest.approx(rows[c].mean()) and row.sample_mean == pytest.approx(known.mean())


def test_distances_with_ties_gaps_and_no_reference(spark, workdir):
    rng = np.random.default_rng(2)
    groups = {"same": [1.0, 2.0, 2.0], "above": [9.0, 9.5], "mixed": rng.integers(0, 5, 40).astype(float).tolist()}
    ours = spark.createDataFrame([(g, "m", v) for g, vs in groups.items() for v in vs], "grp string, measurement string, value double")
    reference = [1.0, 2.0, 2.0, 1.0, 2.0, 2.0]
    theirs = spark.createDataFrame([("m", v) for v in reference], "measurement string, value double")
    got = {r.grp: r for r in distribution_distances(spark, ours, theirs, os.path.join(workdir, "a")).collect()}
    assert (got["same"].distance, got["above"].distance) == (0, 1)
    assert got["mixed"].distance == pytest.approx(_distance(np.array(groups["mixed"]), np.array(reference)))
    none = distribution_distances(spark, ours, theirs.limit(0), os.path.join(workdir, "b")).collect()
    assert all((r.reference_n, r.reference_mean, r.distance) == (0, None, None) for r in none) and len(none) == 3


def test_rows_that_land_later_on_an_applied_day_reach_silver(spark, small_tables, workdir):
    landing = customers.read_landing(spark, small_tables)
    morning = landing.where(F.hour("ingested_at") < 12)
    customers.apply_daily_upserts(spark, morning, workdir)
    state = customers.apply_daily_upserts(spark, landing, workdir)
    assert_same_rows(customers.silver_from_state(spark, state).collect(), oracle(small_tables, customers.SILVER_CUSTOMERS_SQL))
