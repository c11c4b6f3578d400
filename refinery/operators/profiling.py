"""Data-quality reports over raw customer deliveries.

These audit what refinement will do before it runs: column profiles,
repeated deliveries, late versions and per-segment reach.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, nulls and distinct non-null values.

    Each column is grouped by its values on its own, so a task holds one
    column's values at a time, not those of all columns, and reads only that
    column from a columnar file.  Repeated values are counted together before
    the shuffle.  Values are compared exactly (strings by code point, doubles
    by value, timestamps to the microsecond).
    """
    rows = F.col("rows")
    profiles = [
        df.groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(
            F.coalesce(F.sum(rows), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), rows)), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"),
        )
        .select(F.lit(c).alias("column_name"), "*")
        for c in df.columns
    ]
    return reduce(DataFrame.unionByName, profiles)


def versions_per_key(df: DataFrame, key: str, arrival: str, event: str) -> DataFrame:
    """Keys landing more than once: rows, distinct versions, arrival span.

    Rows equal in (key, arrival) are copies of each other, so distinct
    versions are distinct arrival times.  Spark deduplicates (key, arrival)
    pairs on the map side first, so a very hot key is spread over the
    shuffle by its arrival times rather than landing in one task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("landing_rows"),
            F.count_distinct(arrival).alias("distinct_versions"),
            F.min(arrival).alias(f"first_{arrival}"),
            F.max(arrival).alias(f"last_{arrival}"),
            F.max(event).alias("latest_event"),
        )
        .where(F.col("landing_rows") > 1)
    )


def late_versions(
    df: DataFrame,
    key: str,
    arrival: str,
    event: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Flag versions that arrive after a newer version of the same key.

    A version is late when some other version of its key arrived strictly
    earlier yet carries a later ``event`` time, i.e. when the running
    maximum of ``event`` over earlier arrivals exceeds its own.

    A plain running window partitioned by key would put a hot key's rows in
    one task.  Instead this is a two-level prefix scan: arrivals are cut
    into time buckets; the running maximum is taken inside each
    (key, bucket) partition, the per-bucket maxima are combined across
    buckets with a small window, and the two are joined back.  A key's first
    bucket has no earlier maximum, so it takes no part in the join.  Copies of
    a row are flagged alike; null keys or events are left out.  Returns the
    input columns plus a boolean ``late``.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(event).isNotNull())
    rows = rows.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(arrival).cast("timestamp")) / (bucket_seconds * 1_000_000))
    )
    within = Window.partitionBy(key, "_bucket").orderBy(arrival).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("_prior_in_bucket", F.max(event).over(within))
    bucket_max = rows.groupBy(key, "_bucket").agg(F.max(event).alias("_bucket_max"))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = bucket_max.select(
        key, "_bucket", F.max("_bucket_max").over(across).alias("_prior_buckets")
    ).where(F.col("_prior_buckets").isNotNull())
    joined = rows.join(prior_buckets, [key, "_bucket"], "left")
    prior = F.greatest(F.col("_prior_in_bucket"), F.col("_prior_buckets"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(prior > F.col(event), F.lit(False)).alias("late"),
    )


def approx_distinct_per_group(
    df: DataFrame, groups: Sequence[str], col: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` values per group.

    Sketches merge on the map side, so the shuffle carries one fixed-size
    sketch per group and task whatever the group's size.
    """
    return df.groupBy(*groups).agg(F.approx_count_distinct(col, rsd).alias("approx_distinct"))
