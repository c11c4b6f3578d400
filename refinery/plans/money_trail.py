"""Where the money of fraudulent transfers may have gone.

A fraud pays an account; what that account pays out later may be the same
money, and so on.  Accounts are followed in rounds, one transfer further each
time.  A round starts only from accounts that the money has newly reached, or
reached earlier than known before, and looks only at those of their transfers
that no earlier round has followed, so every transfer is followed once however
long the trails are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.transactions import read_transfers
from refinery.workspace import join, new_workspace

_REACHED = "account string, step int, known int, hops int"


def money_trail(transfers: DataFrame, root: str) -> DataFrame:
    """``account, first_step, hops`` for each account that a trail of fraudulent money ends at.

    A trail starts with a fraud; each further transfer is paid by the account
    paid before it, at a later step.  ``first_step`` is the earliest arrival,
    ``hops`` the fewest transfers of any trail there.  Transfers without a
    receiver lead nowhere; repeated ones change nothing.  Rounds are written
    below ``root``, an unused folder.
    """
    spark = transfers.sparkSession
    paid = transfers.where("nameDest IS NOT NULL").select(
        F.col("nameOrig").alias("payer"), F.col("nameDest").alias("account"), F.col("step").cast("int").alias("step"), "isFraud"
    )
    frauds = paid.where("isFraud = 1").groupBy("account").agg(F.min("step").alias("step"))
    rounds = [join(root, "rounds", "hops-1")]
    frauds.select("account", "step", F.lit(None).cast("int").alias("known"), F.lit(1).alias("hops")).write.parquet(rounds[0])

    # Only an account that was paid earlier can pass money on.
    onward = join(root, "onward")
    first_paid = paid.groupBy("account").agg(F.min("step").alias("first_paid")).withColumnRenamed("account", "payer")
    passed_on = paid.join(first_paid, "payer").where("step > first_paid")
    passed_on.select("payer", "account", "step").write.parquet(onward)
    onward = spark.read.schema("payer string, account string, step int").parquet(onward)

    while not (newest := spark.read.schema(_REACHED).parquet(rounds[-1])).isEmpty():
        start = newest.select(F.col("account").alias("payer"), F.col("step").alias("since"), "known")
        # Transfers after ``known`` were followed when the account was first reached.
        followed = onward.join(start, "payer").where("step > since AND (known IS NULL OR step <= known)")
        arrivals = followed.groupBy("account").agg(F.min("step").alias("step"))
        before = spark.read.schema(_REACHED).parquet(*rounds).groupBy("account").agg(F.min("step").alias("known"))
        earlier = arrivals.join(before, "account", "left").where("known IS NULL OR step < known")
        hops = len(rounds) + 1
        path = join(root, "rounds", f"hops-{hops}")
        earlier.select("account", "step", "known", F.lit(hops).alias("hops")).write.parquet(path)
        rounds.append(path)
    reached = spark.read.schema(_REACHED).parquet(*rounds)
    return reached.groupBy("account").agg(F.min("step").alias("first_step"), F.min("hops").alias("hops"))


def fraud_money_trail(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Every account that fraudulent money may have reached, when first and over how many transfers."""
    return money_trail(read_transfers(spark, tables), workdir or new_workspace(spark, "money_trail"))


# -- equivalent SQL (DuckDB dialect) -------------------------------------------

MONEY_TRAIL_SQL = """
WITH RECURSIVE trail(account, step, hops) AS (
  SELECT nameDest, step, 1 FROM money_transfers WHERE isFraud = 1 AND nameDest IS NOT NULL
  UNION
  SELECT m.nameDest, m.step, t.hops + 1 FROM trail t JOIN money_transfers m ON m.nameOrig = t.account AND m.step > t.step
  WHERE m.nameDest IS NOT NULL
)
SELECT account, min(step) AS first_step, min(hops) AS hops FROM trail GROUP BY account"""
