"""Jobs give the same result whatever the file layout, and again when rerun."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F
from test_plans import _plan

from refinery.operators import messages
from refinery.plans import customers, wine
from refinery.sources.topics import ENVELOPE_SCHEMA, Topic, envelope, origin, origin_headers
from refinery.streaming import landing, transactions as transaction_streams, wine as wine_streams


@pytest.fixture(scope="module")
def folders(small_tables, tmp_path_factory):
    """The small tables, each as a folder of three files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("customer_landing", "wine_messages", "graded_messages", "money_transfers"):
        table = pq.read_table(os.path.join(small_tables, f"{name}.parquet"))
        os.makedirs(root / f"{name}.parquet")
        for k in range(3):
            part = table.slice(k * table.num_rows // 3, (k + 1) * table.num_rows // 3 - k * table.num_rows // 3)
            pq.write_table(part, root / f"{name}.parquet" / f"part-{k}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        landing.bronze_stream_ingest,
        landing.stream_segment_summary,
        transaction_streams.stream_transaction_features,
        wine.decode_raw_messages,
        wine.reject_invalid_messages,
        wine.duplicate_message_report,
        wine.graded_message_labels,
        wine_streams.stream_topic_read,
        wine_streams.stream_grade_counts,
        wine_streams.stream_good_feed,
        wine_streams.quarantine_reason_counts,
    ],
)
def test_one_file_and_many_files_agree(spark, small_tables, folders, job):
    whole = job(spark, small_tables).collect()
    assert whole
    assert_same_rows(job(spark, folders).collect(), whole)


def test_empty_topic_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "wine_messages.parquet"))
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "graded_messages.parquet"))
    for job in (
        wine_streams.stream_topic_read,
        wine_streams.stream_grade_counts,
        wine_streams.stream_good_feed,
        wine_streams.quarantine_reason_counts,
    ):
        assert job(spark, str(tmp_path)).count() == 0


def test_reason_counts_add_up(spark, small_tables):
    counts = {r.reason: r.messages for r in wine_streams.quarantine_reason_counts(spark, small_tables).collect()}
    assert counts == Counter(r.reason for r in wine.reject_invalid_messages(spark, small_tables).collect())


@pytest.mark.parametrize("job", [wine.decode_raw_messages, wine.graded_message_labels])
def test_messages_are_parsed_once(spark, small_tables, job):
    assert _plan(job(spark, small_tables)).count("ArrowEvalPython") == 1


def test_rejected_messages_and_good_feed_are_parsed_once(spark, small_tables):
    raw = spark.read.parquet(os.path.join(small_tables, "wine_messages.parquet"))
    graded = spark.read.parquet(os.path.join(small_tables, "graded_messages.parquet"))
    for plan in (messages.reject_raw(raw), messages.good_feed(messages.assess_graded(graded))):
        assert _plan(plan).count("ArrowEvalPython") == 1


def test_derived_messages_carry_their_source(spark):
    source = spark.createDataFrame([(1, 77, b"x")], "partition int, offset long, value binary")
    place = {"partition": F.col("partition"), "offset": F.col("offset")}
    sent = source.select(*envelope("out", F.lit("k"), F.col("value"), **place, headers=origin_headers(**place)))
    # A broker assigns places of its own.
    received = sent.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(5).cast("long"))
    assert tuple(received.select(origin("partition"), origin("offset")).first()) == (1, 77)
    bare = received.withColumn("headers", F.lit(None).cast(ENVELOPE_SCHEMA["headers"].dataType))
    assert tuple(bare.select(origin("partition"), origin("offset")).first()) == (0, 5)
    assert wine_streams.Workspace("/w", kafka={"kafka.bootstrap.servers": "b:9092"}).topic("t") == Topic(
        "t", kafka={"kafka.bootstrap.servers": "b:9092"}
    )


def test_good_feed_survives_restart(spark, folders, small_tables, workdir):
    source = os.path.join(folders, "graded_messages.parquet")
    topic_folder = os.path.join(workdir, "topic")
    os.makedirs(topic_folder)
    ws = wine_streams.Workspace(os.path.join(workdir, "ws"))
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), os.path.join(topic_folder, name))
        out = wine_streams.run_good_feed(spark, Topic("wine_quality", path=topic_folder), ws)
    assert_same_rows(spark.read.parquet(out).collect(), wine_streams.stream_good_feed(spark, small_tables).collect())


def test_stream_runs_on_with_a_trigger(spark, small_tables, workdir):
    before = set(spark.streams.active)
    ws = wine_streams.Workspace(workdir, trigger={"processingTime": "1 second"})
    wine_streams.run_good_feed(spark, wine.graded_topic(small_tables), ws)
    running = [q for q in spark.streams.active if q not in before]
    assert len(running) == 1 and running[0].isActive
    running[0].stop()


def test_regressor_does_not_depend_on_shuffle_partitions(spark, small_tables, workdir):
    results = []
    for parts in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, customers.train_regressor(spark, small_tables).collect()), key=str))
    assert results[0] == results[1]


def test_runs_share_one_table(spark, small_tables):
    first, second = (customers.customer_income_end_to_end(spark, small_tables).first() for _ in range(2))
    runs = spark.read.parquet(customers.runs_table(spark))
    assert runs.where(F.col("run_id").isin(first.run_id, second.run_id)).count() == 2


def test_training_rows_are_bounded_and_held_out_rows_are_not(spark, small_tables):
    samples = wine.read_samples(spark, small_tables)
    training, held_out = wine.split_labelled(samples)
    bounded, same = wine.split_labelled(samples, max_rows=20)
    assert 5 <= bounded.count() <= 40 < training.count() and same.count() == held_out.count()


def test_preprocessor_is_fitted_on_all_training_rows(spark, small_tables, workdir):
    samples = wine.read_samples(spark, small_tables)
    training, _ = wine.split_labelled(samples)
    means = training.agg(*[F.avg(c) for c in wine.MEASUREMENT_COLUMNS]).first()
    trained = wine.train_grade_model(spark, samples, workdir, num_trees=2, max_depth=2, max_rows=20)
    assert trained.model.stages[1].mean.toArray().tolist() == pytest.approx(list(means))
