"""Grouped summaries of customers and categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_summary(silver: DataFrame) -> DataFrame:
    """Per city and category: customers, mean income and mean satisfaction.

    ``count(user_id)`` skips a null id, while that row still feeds both
    means; ``avg`` skips null incomes.  A null city forms its own group.
    Spark plans this as a partial and a final hash aggregate, so only one
    row per segment and map task crosses the shuffle.
    """
    return silver.groupBy(F.col("city"), F.col("product_category").alias("category")).agg(
        F.count("user_id").alias("total_customers"),
        F.avg("income").alias("average_income"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A column's distinct non-null values with the number of rows holding each."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each column's values by descending frequency, ties by code point.

    Returns ``column_name, value, idx`` (``idx`` a double, as MLlib's
    ``StringIndexer`` emits).  The window runs over distinct values per
    column, never over raw rows.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("e")
    ).select("e.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("double").alias("idx"),
    )
