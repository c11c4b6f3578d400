"""The random forest: what its trees learn, and that depth costs no further passes over the rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from refinery.operators.quantiles import _Target, _target_frame, select_ranks


def _rows(spark, values, labels):
    rows = [(k, list(map(float, v)), float(label)) for k, (v, label) in enumerate(zip(values, labels, strict=True))]
    frame = spark.createDataFrame(rows, "id long, v array<double>, _label double")
    return frame.repartition(3, "id").sortWithinPartitions("id").withColumn("pca", array_to_vector("v"))


def test_selecting_ranks_starts_no_python_workers(spark):
    values = spark.range(1000).select(F.lit("v").alias("column_name"), F.col("id").cast("double").alias("value"))
    assert select_ranks(values, [("v", 10), ("v", 1000)]) == [9.0, 999.0]
    frame = _target_frame(spark, [_Target(0, "v", 3, 1.0, 2.0, 0.0, 9.0, below=1)])
    assert frame.dtypes == [("tid", "int"), ("column_name", "string"), ("lo", "double"), ("hi", "double"), ("need", "bigint")]
    assert [tuple(row) for row in frame.collect()] == [(0, "v", 1.0, 2.0, 2)]
    assert "ExistingRDD" not in frame._jdf.queryExecution().executedPlan().toString()
