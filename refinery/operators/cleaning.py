"""Row-level cleaning and version selection for customer records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clamp_negative(col: str | Column, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; null stays null.

    ``greatest`` would turn null into the floor, so a CASE is used instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def narrow_int(col: str | Column) -> Column:
    """Cast to a 32-bit integer; values out of range or unparsable become null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def calendar_date(col: str | Column) -> Column:
    """The calendar date of a timestamp without any time-zone shift."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in double columns) by per-column defaults."""
    return df.fillna(dict(defaults))


def latest_version(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the one greatest by ``order``.

    Rows with a null key form one group.  Struct ordering puts a null field
    first, so a null in an ordering column counts as the earliest value.
    The remaining columns follow ``order`` as tie-breakers, so the survivor
    never depends on partitioning or arrival order.

    This is a grouped maximum of one struct: Spark aggregates partially before the
    shuffle, so a key holding a large share of the rows (a shared guest
    account, say) sends one partial row per map task, not all its rows, to
    the reducer.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order, *rest)).alias("_latest"))
        .select(key, "_latest.*")
        .select(*df.columns)
    )
