"""Parquet files whose times are stored as nanoseconds, which Spark does not read as times.

pandas writes such files.  Their times are read as whole numbers and turned
into timestamps without a time zone, to the microsecond.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from refinery.sources.tables import overwrite_layer


def arrow_uri(path: str) -> str:
    """A path as Spark names it in the form that Arrow's file systems take."""
    scheme, _, rest = path.partition(":/") if ":/" in path else ("file", "", path)
    authority = rest.startswith("/") and scheme != "file"
    return f"{scheme}://{'' if authority else '/'}{quote(rest.lstrip('/'))}"


def _nanosecond_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The names of each file's nanosecond columns, from its footer alone."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSystem

    for batch in batches:
        found = []
        for path in batch["path"]:
            system, name = FileSystem.from_uri(arrow_uri(path))
            with system.open_input_file(name) as file:
                schema = pq.read_schema(file)
            found.append(sorted(f.name for f in schema if pa.types.is_timestamp(f.type) and f.type.unit == "ns"))
        yield pd.DataFrame({"path": batch["path"], "columns": found})


def from_nanoseconds(value: Column) -> Column:
    """Nanoseconds since 1970 as a timestamp without time zone; what is below a microsecond is cut off downwards."""
    micros = (value - F.pmod(value, F.lit(1000))).cast("decimal(20,0)") / F.lit(1000).cast("decimal(4,0)")
    seconds = (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def load_parquet(spark: SparkSession, folder: str, path: str, schema: StructType) -> DataFrame:
    """Replace the table at ``path`` by all Parquet files below ``folder``, whatever unit their times have.

    Files are grouped by which of their columns hold nanoseconds, and each
    group is read as it needs.  Only the file names and those columns' names
    reach the driver, which lists the files of any table in the same way.
    """
    # A session of its own, so that the setting for nanoseconds changes no other reader.
    reader = spark.newSession()
    reader.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    files = (
        reader.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        .load(folder).select("path")
    )
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in files.mapInPandas(_nanosecond_columns, "path string, columns array<string>").toLocalIterator():
        groups.setdefault(tuple(row["columns"]), []).append(row.path)
    loaded = reader.createDataFrame([], schema)
    for columns, paths in sorted(groups.items()):
        times = {f.name for f in schema if isinstance(f.dataType, TimestampNTZType) and f.name in columns}
        stored = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in schema])
        part = reader.read.schema(stored).parquet(*paths)
        loaded = loaded.unionByName(
            part.select(*(from_nanoseconds(F.col(c)).alias(c) if c in times else F.col(c) for c in schema.names))
        )
    overwrite_layer(loaded, path, sources=[folder])
    return spark.read.schema(schema).parquet(path)
