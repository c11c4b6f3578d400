"""Running totals over a whole table in a global order, without one task that sees it all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch


def with_running_totals(rows: DataFrame, order: Sequence[str], values: Sequence[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``before_<value>``: the sum of ``value`` over all rows earlier in ``order``.

    Rows are range-partitioned by ``order``.  The totals of the partitions
    before its own are added to each row's running total within its partition;
    the only unpartitioned window runs over one row per partition.
    """
    ranged = scratch.keep(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(*(F.sum(v).alias(v) for v in values))
    offsets = totals.select("part", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"offset_{v}") for v in values))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"inside_{v}") for v in values))
    return running.join(offsets, "part").select(
        *rows.columns, *((F.col(f"offset_{v}") + F.col(f"inside_{v}")).alias(f"before_{v}") for v in values)
    )
