"""Comparing the distributions of many groups with one reference distribution.

Both sides are counted per distinct value and dealt into ranges of values.  A
range needs only the totals of the ranges before it to know every running
share inside, so no task sees a whole group or the whole reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.sources.tables import overwrite_layer, read_layer


def distribution_distances(spark: SparkSession, groups: DataFrame, reference: DataFrame, path: str) -> DataFrame:
    """Per group and measurement: sizes and means of both sides, and their largest difference in running share.

    ``groups`` has ``grp, measurement, value`` and ``reference`` has
    ``measurement, value``, all values finite.  The difference is taken over all
    numbers; between two values of a group its own share stands still, so it is
    largest at one of them or just below.  ``path`` takes the counted values,
    whose ranges must not change between the passes.
    """
    ours = groups.groupBy("measurement", "value", "grp").agg(F.count(F.lit(1)).alias("n"))
    theirs = reference.groupBy("measurement", "value").agg(F.count(F.lit(1)).alias("r"))
    counted = ours.withColumn("r", F.lit(0)).unionByName(theirs.withColumn("n", F.lit(0)), allowMissingColumns=True)
    ranged = counted.repartitionByRange("measurement", "value").withColumn("part", F.spark_partition_id())
    overwrite_layer(ranged, path)
    ranged = read_layer(spark, path)

    def totals(keys: list[str], count: str, rows: DataFrame) -> DataFrame:
        """Total of ``count`` per ``keys``, and what lies in the ranges before each."""
        weighted = F.sum(F.col("value") * F.col(count)).alias("weighted")
        per_part = rows.groupBy("part", *keys).agg(F.sum(count).alias("here"), weighted)
        every = Window.partitionBy(*keys)
        before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return per_part.select(
            "part",
            *keys,
            F.coalesce(F.sum("here").over(before), F.lit(0)).alias(f"{count}_before"),
            F.sum("here").over(every).alias(f"{count}_total"),
            (F.sum("weighted").over(every) / F.sum("here").over(every).cast("double")).alias(f"{count}_mean"),
        )

    upto = Window.partitionBy("part", "measurement").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("part", "measurement", "grp").orderBy("value")
    here = F.sum("r").over(Window.partitionBy("part", "measurement", "value"))
    rows = ranged.select("*", F.sum("r").over(upto).alias("r_upto"), here.alias("r_here"), F.sum("n").over(own).alias("n_upto"))
    rows = rows.where("n > 0").join(totals(["measurement", "grp"], "n", ranged.where("n > 0")), ["part", "measurement", "grp"])
    reference_totals = totals(["measurement"], "r", ranged).withColumn("r_mean", F.when(F.col("r_total") > 0, F.col("r_mean")))
    rows = rows.join(reference_totals, ["part", "measurement"])

    def gap(n: F.Column, r: F.Column) -> F.Column:
        return F.abs(n / F.col("n_total") - r / F.nullif("r_total", F.lit(0)))

    n, r = F.col("n_before") + F.col("n_upto"), F.col("r_before") + F.col("r_upto")
    return rows.groupBy("grp", "measurement").agg(
        F.first("n_total").alias("n"),
        F.first("n_mean").alias("mean"),
        F.first("r_total").alias("reference_n"),
        F.first("r_mean").alias("reference_mean"),
        F.max(F.greatest(gap(n, r), gap(n - F.col("n"), r - F.col("r_here")))).alias("distance"),
    )
