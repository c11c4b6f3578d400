"""A seeded synthetic customer table for load tests of the customer jobs.

Rows come from ``spark.range(n)``; every value is derived from a hash of
``(seed, column, id)``, so a row never depends on how the range is
partitioned and the table can be generated at any size on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# City and product category values of generated customers.
CITIES = ("NY", "LA", "Chicago", "Houston", "Phoenix")
CATEGORIES = ("Electronics", "Clothing", "Home", "Books", "Sports")

INCOME_MEAN = 50_000.0
INCOME_SD = 15_000.0
AGE_RANGE = (18, 65)  # upper bound exclusive
SCORE_RANGE = (1, 6)  # upper bound exclusive
FIRST_PURCHASE = "2020-01-01 00:00:00"
# Hourly purchase times wrap before they would pass the year 9999.
HOURS_BEFORE_WRAP = 69_000_000


def uniform(seed: int, column: str) -> Column:
    """A uniform double in [0, 1) from 53 hashed bits of ``(seed, column, id)``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(column), F.col("id")), 11)
    return bits.cast("double") / float(2**53)


def _pick(values: tuple[str, ...], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _integers(bounds: tuple[int, int], u: Column) -> Column:
    low, high = bounds
    return (F.lit(low) + F.floor(u * (high - low))).cast("bigint")


def generate_customers(
    spark: SparkSession, n: int, seed: int = 42, num_partitions: int | None = None
) -> DataFrame:
    """``n`` customers: sequential ids, uniform ages and scores, normal incomes.

    Income is Normal(50000, 15000) by the Box-Muller transform, rounded to
    cents; purchase times are hourly from 2020-01-01 in id order.
    """
    ids = spark.range(n, numPartitions=num_partitions) if num_partitions else spark.range(n)
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, "income_radius")))
    angle = 2.0 * math.pi * uniform(seed, "income_angle")
    income = F.bround(F.lit(INCOME_MEAN) + F.lit(INCOME_SD) * radius * F.cos(angle), 2)
    start = F.lit(FIRST_PURCHASE).cast("timestamp_ntz")
    return ids.select(
        F.col("id").alias("user_id"),
        _integers(AGE_RANGE, uniform(seed, "age")).alias("age"),
        income.alias("income"),
        _pick(CITIES, uniform(seed, "city")).alias("city"),
        F.timestamp_add("HOUR", F.col("id") % HOURS_BEFORE_WRAP, start).alias("last_purchase"),
        _pick(CATEGORIES, uniform(seed, "product_category")).alias("product_category"),
        _integers(SCORE_RANGE, uniform(seed, "satisfaction_score")).alias("satisfaction_score"),
    )
