"""Intermediate tables on shared storage, and a size-bounded filter for ids and hashes."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.workspace import join, new_workspace


class Shared:
    """A read-only object sent to every executor once.

    It travels as bytes that carry the package's own classes with them, so
    workers need not have the package installed.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._bytes = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Any:
        return cloudpickle.loads(self._bytes.value)


class Scratch:
    """Tables one job writes and reads again, below ``spark.checkpoint.dir``.

    A written table cuts the lineage and outlives the executors that made it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_workspace(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = join(self._folder, f"table-{self._tables}")
        self._tables += 1
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


#: Most ids that are sent to every executor instead of being joined by a shuffle.
SENT_IDS = 250_000


def _sent(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` is in ``ids``."""
    return rows.join(_sent(ids), "id", "left_semi")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` is not in ``ids``."""
    return rows.join(_sent(ids), "id", "left_anti")


FILTER_BITS = 1 << 24
_WORD_BITS = 1 << 15


def bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """Bits marking ``column``'s 64-bit hashes by their low 24 bits: always 2 MB.

    It may let other values through, never hold one back; callers join what
    passes exactly.  Spark builds the bits as bitmaps of 32,768 positions, of
    which at most 512 reach the driver.
    """
    position = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = (
        values.select(F.floor(position / _WORD_BITS).cast("int").alias("part"), (position % _WORD_BITS).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    out = np.zeros((FILTER_BITS // _WORD_BITS, _WORD_BITS // 8), np.uint8)
    for row in parts:
        out[row.part] = np.frombuffer(bytes(row.bits), np.uint8)
    return out.reshape(-1)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through."""
    position = hashes.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(position >> np.uint64(3)).astype(np.int64)] >> (position & np.uint64(7)).astype(np.uint8)) & 1 == 1


