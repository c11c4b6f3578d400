"""Exact and approximate quantiles of several columns at once.

``Q_p`` is the smallest value ``v`` such that at least ``p * n`` of the
column's ``n`` non-null, non-NaN values are ``<= v`` (a discrete quantile,
always a value of the column).

Exact quantiles are found by distributed selection rather than by holding
every distinct value in one task: an approximate sketch brackets the target
rank, a counting pass checks the bracket, equal-width histograms narrow it
while it still holds many rows, and a final window ranks the few values
left.  Each pass is a grouped aggregate over the scan, so only a handful of
numbers per target ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rank error of the approximate sketch is about n / ACCURACY.
ACCURACY = 10_000
HISTOGRAM_BUCKETS = 4_096
# Points of the approximate percentile grid that brackets each target.
GRID = 1_000
# Histogram passes before the remaining bracket is ranked directly; each
# pass shrinks the bracket's width by HISTOGRAM_BUCKETS.
MAX_NARROWING = 6


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack columns into ``(column_name, value)``, dropping null and NaN."""
    stacked = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
            )
        ).alias("e")
    ).select("e.*")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def rank_target(p: float, n: int) -> int:
    """Smallest integer rank r with r >= p * n (at least 1)."""
    frac = Fraction(p).limit_denominator(1_000_000) * n
    r = frac.numerator // frac.denominator + (1 if frac.denominator != 1 and frac.numerator % frac.denominator else 0)
    return max(1, int(r))


@dataclass
class _Target:
    tid: int
    column: str
    rank: int
    lo: float
    hi: float
    vmin: float
    vmax: float
    below: int = 0
    inside: int = 0
    value: float | None = None
    narrowed: int = 0


def _target_frame(spark: SparkSession, targets: list[_Target]) -> DataFrame:
    """``tid, column_name, lo, hi, need``; an Arrow table reaches Spark without a job in Python workers."""
    columns = {
        "tid": pa.array([t.tid for t in targets], pa.int32()),
        "column_name": pa.array([t.column for t in targets], pa.string()),
        "lo": pa.array([float(t.lo) for t in targets], pa.float64()),
        "hi": pa.array([float(t.hi) for t in targets], pa.float64()),
        "need": pa.array([t.rank - t.below for t in targets], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def select_ranks(
    values: DataFrame,
    wanted: Sequence[tuple[str, int]],
    *,
    accuracy: int = ACCURACY,
    final_rows: int = 1_000_000,
) -> list[float | None]:
    """Exact value at each 1-based ``(column_name, rank)`` of ``values``.

    ``values`` is the stacked ``(column_name, value)`` frame.  Returns None
    for a rank outside ``1..n``.
    """
    ranked = [(c, (lambda n, r=r: r)) for c, r in wanted]
    return _select(values, ranked, accuracy=accuracy, final_rows=final_rows)[0]


def _select(
    values: DataFrame,
    wanted: Sequence[tuple[str, Callable[[int], int]]],
    *,
    accuracy: int = ACCURACY,
    final_rows: int = 1_000_000,
) -> tuple[list[float | None], dict[str, int]]:
    """Values at ranks given as functions of each column's count, and the counts.

    The first pass gathers, per column, the count, extremes and a percentile
    grid; the ranks are computed from the counts, so no separate counting
    pass is needed.
    """
    spark = values.sparkSession
    columns = sorted({c for c, _ in wanted})
    if not columns:
        return [], {}
    delta = 2.0 / accuracy
    stats = {
        r["column_name"]: r
        for r in values.where(F.col("column_name").isin(columns))
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("vmin"),
            F.max("value").alias("vmax"),
            F.percentile_approx("value", [i / GRID for i in range(GRID + 1)], accuracy).alias("grid"),
        )
        .collect()
    }
    column_counts = {c: (stats[c]["n"] if c in stats else 0) for c in columns}
    targets: list[_Target] = []
    results: list[float | None] = [None] * len(wanted)
    for i, (col, rank_of) in enumerate(wanted):
        s = stats.get(col)
        if s is None:
            continue
        n = s["n"]
        rank = rank_of(n)
        if rank < 1 or rank > n:
            continue
        # Bracket from the percentile grid: rank error of each grid value is
        # at most about n / accuracy; widen by one grid step plus that error.
        p = rank / n
        lo_idx = max(0, int((p - delta) * GRID))
        hi_idx = min(GRID, int((p + delta) * GRID) + 1)
        grid = s["grid"]
        targets.append(_Target(i, col, rank, grid[lo_idx], grid[hi_idx], s["vmin"], s["vmax"]))

    active = targets
    while active:
        frame = F.broadcast(_target_frame(spark, active))
        counts = {
            r["tid"]: r
            for r in values.join(frame, "column_name")
            .groupBy("tid")
            .agg(
                F.count_if(F.col("value") < F.col("lo")).alias("below"),
                F.count_if((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))).alias("inside"),
            )
            .collect()
        }
        retry, narrow, final = [], [], []
        for t in active:
            c = counts.get(t.tid)
            t.below = c["below"] if c else 0
            t.inside = c["inside"] if c else 0
            if t.below >= t.rank:
                t.lo = t.vmin
                retry.append(t)
            elif t.below + t.inside < t.rank:
                t.hi = t.vmax
                retry.append(t)
            elif t.lo == t.hi:
                t.value = t.lo
            elif t.inside <= final_rows or t.narrowed >= MAX_NARROWING:
                final.append(t)
            else:
                narrow.append(t)
        if final:
            _finish(spark, values, final)
        if narrow:
            _narrow(spark, values, narrow)
        active = retry + narrow
    for t in targets:
        results[t.tid] = t.value
    return results, column_counts


def _narrow(spark: SparkSession, values: DataFrame, targets: list[_Target]) -> None:
    """Shrink each bracket to the histogram bucket holding its target rank."""
    frame = F.broadcast(_target_frame(spark, targets))
    width = (F.col("hi") - F.col("lo")) / HISTOGRAM_BUCKETS
    bucket = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(HISTOGRAM_BUCKETS - 1))
    hist = (
        values.join(frame, "column_name")
        .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        .groupBy("tid", bucket.alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("bmin"), F.max("value").alias("bmax"))
    )
    by_target: dict[int, list] = {}
    for r in hist.collect():
        by_target.setdefault(r["tid"], []).append(r)
    for t in targets:
        seen = t.below
        t.narrowed += 1
        for r in sorted(by_target.get(t.tid, []), key=lambda r: r["b"]):
            if seen + r["n"] >= t.rank:
                t.lo, t.hi = r["bmin"], r["bmax"]
                break
            seen += r["n"]


def _finish(spark: SparkSession, values: DataFrame, targets: list[_Target]) -> None:
    """Rank the few values left in each bracket with a window per target."""
    frame = F.broadcast(_target_frame(spark, targets))
    inside = (
        values.join(frame, "column_name")
        .where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
        .groupBy("tid", "need", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = F.sum("n").over(
        Window.partitionBy("tid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    found = (
        inside.withColumn("cum", running)
        .where(F.col("cum") >= F.col("need"))
        .groupBy("tid")
        .agg(F.min("value").alias("q"))
        .collect()
    )
    by_tid = {r["tid"]: r["q"] for r in found}
    for t in targets:
        t.value = by_tid.get(t.tid)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """``column_name, n_values`` and one ``q<pct>`` column per probability.

    Values are exact discrete quantiles; all are null for a column without
    values.  The result has one row per column, in the given order.
    """
    spark = df.sparkSession
    values = long_values(df, columns)
    wanted = [(c, (lambda n, p=p: rank_target(p, n))) for c in columns for p in probabilities]
    found, counts = _select(values, wanted)
    rows = []
    for i, c in enumerate(columns):
        qs = found[i * len(probabilities) : (i + 1) * len(probabilities)]
        rows.append((c, int(counts.get(c, 0)), *[None if q is None else float(q) for q in qs]))
    names = [quantile_name(p) for p in probabilities]
    schema = "column_name string, n_values bigint, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = ACCURACY
) -> DataFrame:
    """Like :func:`exact_quantiles` with rank error about ``n / accuracy``, in one pass."""
    values = long_values(df, columns)
    agg = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [float(p) for p in probabilities], accuracy).alias("_q"),
    )
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    names = F.array(*[F.lit(c) for c in columns])
    present = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    joined = present.join(agg, "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        *[F.col("_q")[i].alias(quantile_name(p)) for i, p in enumerate(probabilities)],
        order[F.col("column_name")].alias("_order"),
    ).orderBy("_order").drop("_order")


def quantile_name(p: float) -> str:
    return "q" + f"{p * 100:g}".replace(".", "_")
