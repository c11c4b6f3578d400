"""Streams equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from conftest import assert_same_rows
from pyspark.sql import functions as F

from refinery.operators import messages
from refinery.plans import customers, wine
from refinery.sources.topics import Topic
from refinery.streaming import landing, runner
from refinery.streaming import wine as wine_streams


def _split_table(source: str, folder: str, name: str, parts: int, start: int = 0) -> list[str]:
    """Write ``parts`` slices of a Parquet table, shuffled by a fixed stride."""
    table = pq.read_table(source)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        idx = order[k::parts]
        path = os.path.join(folder, f"{name}-{start + k:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _landing_stream(spark, folder):
    return (
        spark.readStream.schema(customers.LANDING_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_bronze_stream_survives_restart(spark, small_tables, workdir):
    source = os.path.join(small_tables, "customer_landing.parquet")
    incoming = os.path.join(workdir, "incoming")
    table = pq.read_table(source)
    half = table.num_rows // 2
    os.makedirs(incoming)
    pq.write_table(table.slice(0, half), os.path.join(incoming, "part-000.parquet"))
    bronze, ckpt = os.path.join(workdir, "bronze"), os.path.join(workdir, "ckpt")
    landing.ingest_bronze(_landing_stream(spark, incoming), bronze, ckpt)
    pq.write_table(table.slice(half), os.path.join(incoming, "part-001.parquet"))
    landing.ingest_bronze(_landing_stream(spark, incoming), bronze, ckpt)
    landing.ingest_bronze(_landing_stream(spark, incoming), bronze, ckpt)
    got = spark.read.parquet(bronze).collect()
    expected = spark.read.parquet(source).collect()
    assert_same_rows(got, expected)


def test_segment_summary_stream_equals_batch_gold(spark, small_tables, workdir):
    source = os.path.join(small_tables, "customer_landing.parquet")
    incoming = os.path.join(workdir, "incoming")
    paths = _split_table(source, incoming + "-all", "landing", 4)
    os.makedirs(incoming)
    summary = os.path.join(workdir, "summary")
    ckpt = os.path.join(workdir, "ckpt")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, os.path.join(incoming, os.path.basename(p)))
        landing.maintain_summary(_landing_stream(spark, incoming), summary, ckpt)
    expected = customers.medallion_gold(spark, small_tables, os.path.join(workdir, "batch")).collect()
    assert_same_rows(runner.newest_version(spark, summary, landing.SUMMARY_SCHEMA).collect(), expected)


def test_grade_counts_stream_survives_restart(spark, small_tables, workdir):
    source = os.path.join(small_tables, "graded_messages.parquet")
    folder = os.path.join(workdir, "topic")
    paths = _split_table(source, folder + "-all", "graded", 3)
    os.makedirs(folder)
    ws = wine_streams.Workspace(os.path.join(workdir, "ws"))
    topic = Topic("wine_quality", path=folder, max_files_per_trigger=1)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
        out = wine_streams.run_grade_counts(spark, topic, ws)
    batch = messages.counted_grades(messages.assess_graded(spark.read.parquet(source)))
    expected = batch.groupBy("grade").agg(F.count(F.lit(1)).alias("messages")).collect()
    assert_same_rows(runner.newest_version(spark, out, wine_streams.COUNT_SCHEMA).collect(), expected)


def test_topic_read_resumes_without_repeats(spark, small_tables, workdir):
    source = os.path.join(small_tables, "wine_messages.parquet")
    folder = os.path.join(workdir, "topic")
    paths = _split_table(source, folder + "-all", "raw", 2)
    os.makedirs(folder)
    ws = wine_streams.Workspace(os.path.join(workdir, "ws"))
    topic = Topic("raw_wine_params", path=folder)
    out = ws.table("copy")
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
        writer = (
            wine_streams.stream_topic(spark, topic)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ws.checkpoint("copy"))
        )
        runner.drain(writer, "copy")
    got = spark.read.parquet(out).select("topic", "partition", "offset").collect()
    expected = spark.read.parquet(source).select("topic", "partition", "offset").collect()
    assert_same_rows(got, expected)


def test_stream_score_equals_batch_prediction(spark, small_tables, workdir):
    streamed = wine_streams.stream_score(spark, small_tables, workdir)
    models = os.path.join(workdir, "training", "models")
    model = wine.load_halves(os.path.join(models, "preprocessor"), os.path.join(models, "classifier"))
    decoded = wine.decode_raw_messages(spark, small_tables)
    batch = wine.score(model, decoded).select("partition", "offset", F.col("prediction").alias("quality"))
    got = streamed.select("partition", "offset", "quality").collect()
    assert_same_rows(got, batch.collect())


def test_preprocess_stream_resumes_and_equals_batch(spark, small_tables, workdir):
    source = os.path.join(small_tables, "wine_messages.parquet")
    folder = os.path.join(workdir, "topic")
    paths = _split_table(source, folder + "-all", "raw", 2)
    os.makedirs(folder)
    trained = wine.train_grade_model(
        spark, wine.read_samples(spark, small_tables), os.path.join(workdir, "training"), num_trees=5, max_depth=5
    )
    preprocessor = wine.load_model(trained.preprocessor_path)
    ws = wine_streams.Workspace(os.path.join(workdir, "ws"))
    topic = Topic("raw_wine_params", path=folder)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))
        out = wine_streams.run_preprocessing(spark, topic, preprocessor, ws)
    streamed = wine_streams.decode_model_input(wine_streams.read_topic(spark, out))
    batch = wine_streams.preprocess(wine.decode_raw_messages(spark, small_tables), preprocessor)
    flat = [F.col("partition"), F.col("offset"), F.flatten("data").alias("d")]
    got = [(r["partition"], r["offset"], tuple(r["d"])) for r in streamed.select(*flat).collect()]
    expected = [(r["partition"], r["offset"], tuple(r["d"])) for r in batch.select(*flat).collect()]
    assert_same_rows(got, expected, digits=9)


def test_stream_inference_counts_every_valid_message(spark, small_tables, workdir):
    counts = wine_streams.stream_inference(spark, small_tables, workdir).collect()
    valid = wine.decode_raw_messages(spark, small_tables).count()
    assert sum(r["messages"] for r in counts) == valid
    quarantined = spark.read.parquet(os.path.join(workdir, "tables", "quarantine")).count()
    assert quarantined + valid == spark.read.parquet(os.path.join(small_tables, "wine_messages.parquet")).count()


def test_a_version_is_one_file_whose_rows_were_computed_in_several_tasks(spark, workdir):
    batch = spark.range(0, 8, 1, 4).select("id", F.spark_partition_id().alias("task"))
    runner.publish_versions(workdir)(batch, 0)
    folder = os.path.join(workdir, "version=0")
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) == 1
    assert spark.read.parquet(folder).select("task").distinct().count() == 4


def test_counting_streams_keep_no_more_state_partitions_than_cores(spark, small_tables, workdir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        wine_streams.stream_grade_counts(spark, small_tables, workdir).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = os.path.join(workdir, "checkpoints", "grade_counts", "state", "0")
    parts = [name for name in os.listdir(state) if name.isdigit()]
    assert len(parts) == min(40, spark.sparkContext.defaultParallelism)


def test_large_summary_state_lies_on_disk_in_small_parts(spark, small_tables, workdir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = landing.landing_stream(spark, small_tables)
    landing.maintain_summary(stream, f"{workdir}/summary", f"{workdir}/checkpoint", customers_expected=10_000_000)
    with open(f"{workdir}/checkpoint/offsets/0") as file:
        started = file.read()
    assert "RocksDBStateStoreProvider" in started
    assert '"spark.sql.shuffle.partitions":"20"' in started
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
