"""Reading and writing tables and refinement layers.

Layers are addressed by path and written whole with ``mode("overwrite")`` so
that reruns replace rather than accumulate.  The format is a parameter:
Parquet by default, ``delta`` or any other Spark data source when its
connector is on the classpath.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.workspace import contains, join


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``: one file, or a folder of files."""
    return join(folder, f"{name}.parquet")


def streamed_table_path(folder: str, name: str) -> str:
    """The same path as a pattern, which file streams accept for a file and for a folder alike."""
    return join(folder, f"{name}.parque[t]")


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written to ``path`` so far; no rows if it had nothing to write yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; a declared schema skips footer merging."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV from any Hadoop-compatible URI.

    Without a schema the types are inferred, which costs an extra pass over
    the file; production jobs should pass one.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def load_text_lines(spark: SparkSession, folder: str, path: str, file_glob: str = "*.txt") -> DataFrame:
    """Load text files below ``folder`` into a table at ``path``; returns ``(log_file, line_no, line)`` rows.

    ``log_file`` is the file's path relative to ``folder``.  Only a line feed
    ends a line, so carriage returns and empty lines are kept; ``line_no``
    counts from 1.  Spark reads a large file in pieces, so the table keeps each
    line's place within its piece, and the number of lines in all earlier
    pieces of the file is added to it.  Files without any line give no rows.
    """
    if contains(path, folder) or contains(folder, path):
        raise ValueError(f"refusing to load {folder!r} into {path!r}: they overlap")
    read = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", file_glob)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    # Written before they are counted: a second read might cut the files differently.
    overwrite_layer(read, path, sources=[folder])
    lines = read_parquet(spark, path, read.schema)
    pieces = lines.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "file", "piece", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    base = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # Paths arrive percent-encoded; a plus sign stands for itself in them.
    full = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(full, F.instr(full, base) + F.length(F.lit(base)), F.length(full))
    return lines.join(starts, ["file", "piece"]).select(
        relative.alias("log_file"), (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line"
    )


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a layer's current contents."""
    return spark.read.format(fmt).load(path)


def overwrite_layer(
    df: DataFrame,
    path: str,
    *,
    sources: Iterable[str] = (),
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the layer at ``path`` with ``df``.

    A file-format overwrite deletes the target before the new files are
    complete, so a target that holds one of the job's own inputs would be
    destroyed mid-read.  Such targets are refused.
    """
    for source in sources:
        if contains(path, source) or contains(source, path):
            raise ValueError(f"refusing to overwrite {path!r}: it overlaps the input {source!r}")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.format(fmt).mode("append").save(path)


def clustered_rewrite(
    df: DataFrame,
    path: str,
    key: str,
    *,
    num_files: int | None = None,
    rows_per_file: int = 2_000_000,
    source: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Rewrite ``df`` to a new location with rows range-clustered on ``key``.

    Each output file covers a range of ``key`` values disjoint from every
    other file's range, so readers filtering on ``key`` skip files by their
    min/max statistics.  Rows with a null key go to files of their own.
    This is single-column Z-ordering; the contents are unchanged.
    """
    if source is not None and (contains(path, source) or contains(source, path)):
        raise ValueError(f"refusing to rewrite {source!r} onto itself")
    if num_files is None:
        num_files = max(1, math.ceil(df.count() / rows_per_file))
    keyed = df.where(F.col(key).isNotNull())
    nulls = df.where(F.col(key).isNull())
    clustered = keyed.repartitionByRange(num_files, F.col(key)).sortWithinPartitions(key)
    clustered.write.format(fmt).mode("overwrite").save(path)
    # Rows with a null key are appended by a second write, so they can never
    # share a file with a non-null range (a single job may merge partitions).
    nulls.repartition(num_files, *df.columns).write.format(fmt).mode("append").save(path)


def lookup_rewrite(
    df: DataFrame,
    path: str,
    first: str,
    second: str,
    *,
    least_files: int = 64,
    rows_per_file: int = 2_000_000,
    source: str | None = None,
) -> None:
    """Rewrite ``df`` to a new location so that filters on either of two columns skip most files.

    Rows are cut into stripes of ``first`` values, about as many as half the
    number of files has as its square root, and each stripe into files by
    ranges of ``second``.  A value of either column then lies in the range of
    few files.  Rows without a ``first`` value form a stripe of their own, and a
    very common value is spread over as many files as its rows need.
    """
    if source is not None and (contains(path, source) or contains(source, path)):
        raise ValueError(f"refusing to rewrite {source!r} onto itself")
    rows = df.count()
    files = max(1, min(least_files, rows // 16), math.ceil(rows / rows_per_file))
    stripes = max(1, round(math.sqrt(files / 2)))
    shares = [k / stripes for k in range(1, stripes)]
    stripe = F.lit(1)
    if shares:
        limits = [v for v in df.agg(F.percentile_approx(first, shares)).first()[0] or [] if v is not None]
        for limit in sorted(set(limits)):
            stripe = stripe + (F.col(first) > F.lit(limit)).cast("int")
    laid_out = df.repartitionByRange(files, F.coalesce(stripe, F.lit(0)), F.col(second))
    laid_out.sortWithinPartitions(second, first).write.mode("overwrite").parquet(path)
