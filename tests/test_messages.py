"""Message validation, grade labels, run-log parsing and publishing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from refinery.functions.wine import MEASUREMENTS, assess_graded_message, assess_raw_message
from refinery.operators import messages
from refinery.plans import wine
from refinery.sources.topics import ENVELOPE_SCHEMA

# Made-up measurement values for the tests.
GOOD = {member: float(i + 1) for i, (_, member) in enumerate(MEASUREMENTS)}


def _message(value, offset):
    return ("raw_wine_params", 0, offset, b"producer-0", value, [], None)


def _frame(spark, values):
    rows = [_message(v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_raw_message_reasons(spark):
    # Deliberately broken messages, made up for the test.
    nan_field = json.dumps({**GOOD, "pH": 1.0}).replace('"pH": 1.0', '"pH": NaN')
    values = [
        None,
        b"",
        b"{bad",
        json.dumps(GOOD).encode() + b" x",
        b"[1]",
        b"{}",
        json.dumps({k: v for k, v in GOOD.items() if k != "alcohol"}).encode(),
        json.dumps({**GOOD, "alcohol": None}).encode(),
        json.dumps({**GOOD, "alcohol": "9.5"}).encode(),
        json.dumps({**GOOD, "alcohol": True}).encode(),
        nan_field.encode(),
        json.dumps({**GOOD, "note": "x" * 4000}).encode(),
        json.dumps({**GOOD, "alcohol": 25}).encode(),
        b"\xff\xfe",
    ]
    expected = [
        "empty", "empty", "malformed", "malformed", "not_object", "missing_field", "missing_field",
        "bad_field", "bad_field", "bad_field", "bad_field", None, None, "malformed",
    ]
    df = _frame(spark, values)
    assessed = {r["offset"]: r for r in messages.assess_raw(df).collect()}
    assert [assessed[i]["reason"] for i in range(len(values))] == expected
    decoded = messages.decode_raw(df).collect()
    assert len(decoded) == 2
    assert {r["alcohol"] for r in decoded} == {11.0, 25.0}
    assert len(messages.reject_raw(df).collect()) == len(values) - 2


def test_shape_checks_come_before_field_checks():
    assert assess_raw_message(b"{}")[0] == "missing_field"
    assert assess_raw_message(b"[1]")[0] == "not_object"
    assert assess_raw_message(None)[0] == "empty"


def test_graded_labels_and_counts(spark):
    raw = json.dumps(GOOD)
    values = [
        f'{{"quality": 5, "raw": {raw}}}'.encode(),
        f'{{"quality": 6, "raw": {raw}}}'.encode(),
        f'{{"quality": 6.0, "raw": {raw}}}'.encode(),
        f'{{"quality": 9, "raw": {raw}}}'.encode(),
        f'{{"quality": 10, "raw": {raw}}}'.encode(),
        f'{{"quality": "6", "raw": {raw}}}'.encode(),
        b'{"quality": 7}',
        b'{"quality": 8, "raw": 3}',
        b'{"quality": 6.5, "raw": {}}',
        b"",
    ]
    df = _frame(spark, values)
    labels = {r["offset"]: (r["grade_code"], r["grade"]) for r in messages.graded_labels(df).collect()}
    assert labels[0] == (5, "average")
    assert labels[2] == (6, "good")
    assert labels[4] == (10, None)
    assert labels[5] == (None, None)
    assert labels[8] == (None, None)
    assert labels[9] == (None, None)
    assessed = messages.assess_graded(df)
    counts = {r["grade"]: r["n"] for r in messages.counted_grades(assessed).groupBy("grade").agg(F.count("*").alias("n")).collect()}
    assert counts == {"average": 1, "good": 2, "outstanding": 1, "excellent": 1}
    feed = messages.good_feed(assessed).collect()
    assert sorted(r["quality"] for r in feed) == ["good", "good", "outstanding"]
    assert all(r["alcohol"] == 11.0 for r in feed)


def test_graded_helper_reads_raw_members_by_exact_name():
    value = json.dumps({"quality": 7, "raw": {"pH": 3.2, "PH": 9.9, "alcohol": "x"}}).encode()
    is_object, has_raw, raw_is_object, code, *values = assess_graded_message(value)
    assert (is_object, has_raw, raw_is_object, code) == (True, True, True, 7)
    named = dict(zip([c for c, _ in MEASUREMENTS], values))
    assert named["ph"] == 3.2 and named["alcohol"] is None


def _log(lines):
    return [("c1/one_node.txt", i + 1, line) for i, line in enumerate(lines)]


BLOCK = [
    "Initial RAM usage: 40.0%",
    "[Timer] Data load: 10.000 sec",
    "[Timer] Encoding: 2.000 sec",
    "[Timer] Scaling: 20.000 sec",
    "[Timer] Total execution time: 33.00 sec",
    "Final RAM usage: 52.5%",
]


def test_publish_round_trip(spark, small_tables, workdir):
    published = wine.publish_wine_topic(spark, small_tables, workdir).collect()
    samples = wine.read_samples(spark, small_tables).collect()
    assert len(published) == len(samples)
    keys = [bytes(r["key"]).decode() for r in published]
    assert abs(keys.count("producer-0") - keys.count("producer-1")) <= 1
    decoded = sorted(
        (tuple(json.loads(bytes(r["value"]))[member] for _, member in MEASUREMENTS) for r in published), key=repr
    )
    expected = sorted((tuple(r[c] for c, _ in MEASUREMENTS) for r in samples), key=repr)
    assert decoded == expected


def test_missing_table_is_an_analysis_error(spark, workdir):
    with pytest.raises(AnalysisException):
        wine.read_samples(spark, workdir).collect()


def test_publishing_a_null_value_fails(spark, workdir):
    import os

    from refinery.sources.topics import Topic, envelope, publish

    df = spark.createDataFrame([("k", None)], "k string, v binary")
    topic = Topic("raw_wine_params", path=os.path.join(workdir, "topic"))
    with pytest.raises(Exception, match="null value"):
        publish(df.select(*envelope("raw_wine_params", F.col("k"), F.col("v"))), topic)
