"""Column helpers for wine measurements, grades and their JSON messages.

Message values are UTF-8 JSON produced by other systems.  Checking them the
way a Python JSON consumer does (exactly one value, where the bare words
NaN, Infinity and -Infinity are numbers) needs a strict parser, which
Spark's built-in JSON functions are not: they accept trailing text and
reject NaN.  The parse therefore runs as a vectorized pandas UDF over Arrow
batches; it is a per-message helper with no state, and everything around
it (filters, joins, aggregates, streams) stays in Spark.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Measurement columns and the member names they carry in JSON messages.
MEASUREMENTS = (
    ("fixed_acidity", "fixed acidity"),
    ("volatile_acidity", "volatile acidity"),
    ("citric_acid", "citric acid"),
    ("residual_sugar", "residual sugar"),
    ("chlorides", "chlorides"),
    ("free_sulfur_dioxide", "free sulfur dioxide"),
    ("total_sulfur_dioxide", "total sulfur dioxide"),
    ("density", "density"),
    ("ph", "pH"),
    ("sulphates", "sulphates"),
    ("alcohol", "alcohol"),
)
MEASUREMENT_COLUMNS = tuple(c for c, _ in MEASUREMENTS)

# Grade codes and their names.
GRADE_NAMES = {
    3: "poor",
    4: "fair",
    5: "average",
    6: "good",
    7: "very_good",
    8: "excellent",
    9: "outstanding",
}
GOOD_GRADE = 6

# Reasons a raw measurement message is rejected, in the order they are tested.
REJECT_REASONS = ("empty", "malformed", "not_object", "missing_field", "bad_field")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def grade_name(code: Column) -> Column:
    """Name of a grade code; null for codes without a name."""
    mapping = F.create_map(*[x for k, v in GRADE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code.cast("int"))


def _finite_number(v) -> float | None:
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        f = float(v)
    except OverflowError:
        return None
    return f if math.isfinite(f) else None


def _decode(raw):
    """(status, parsed): status is 'empty', 'malformed' or 'ok'."""
    if raw is None or len(raw) == 0:
        return "empty", None
    try:
        return "ok", json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError, RecursionError):
        return "malformed", None


def assess_raw_message(raw) -> tuple:
    """Reason (or None) and the eleven measurements of one raw message."""
    status, obj = _decode(raw)
    empty = (None,) * len(MEASUREMENTS)
    if status != "ok":
        return (status, *empty)
    if not isinstance(obj, dict):
        return ("not_object", *empty)
    if any(member not in obj for _, member in MEASUREMENTS):
        return ("missing_field", *empty)
    values = tuple(_finite_number(obj[member]) for _, member in MEASUREMENTS)
    if any(v is None for v in values):
        return ("bad_field", *empty)
    return (None, *values)


RAW_ASSESSMENT = StructType(
    [StructField("reason", StringType())] + [StructField(c, DoubleType()) for c in MEASUREMENT_COLUMNS]
)


@F.pandas_udf(RAW_ASSESSMENT)
def raw_message_assessment(values: pd.Series) -> pd.DataFrame:
    """Vectorized :func:`assess_raw_message` over a batch of message values."""
    rows = [assess_raw_message(v) for v in values]
    return pd.DataFrame(rows, columns=["reason", *MEASUREMENT_COLUMNS])


# Marked so that Spark parses each message once instead of again for every filter on the result.
raw_message_assessment = raw_message_assessment.asNondeterministic()


def _grade_code(v) -> int | None:
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if _INT_MIN <= v <= _INT_MAX else None
    if isinstance(v, float) and math.isfinite(v) and v.is_integer() and _INT_MIN <= v <= _INT_MAX:
        return int(v)
    return None


def _raw_number(v) -> float | None:
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        return float(v)
    except OverflowError:
        return math.copysign(math.inf, v)


def assess_graded_message(raw) -> tuple:
    """Decoded flags, grade code and raw measurements of one graded message."""
    status, obj = _decode(raw)
    empty = (None,) * len(MEASUREMENTS)
    if status != "ok" or not isinstance(obj, dict):
        return (False, False, False, None, *empty)
    code = _grade_code(obj["quality"]) if "quality" in obj else None
    has_raw = "raw" in obj
    body = obj.get("raw")
    if not isinstance(body, dict):
        return (True, has_raw, False, code, *empty)
    values = tuple(_raw_number(body.get(member)) for _, member in MEASUREMENTS)
    return (True, has_raw, True, code, *values)


GRADED_ASSESSMENT = StructType(
    [
        StructField("is_object", BooleanType()),
        StructField("has_raw", BooleanType()),
        StructField("raw_is_object", BooleanType()),
        StructField("grade_code", IntegerType()),
    ]
    + [StructField(c, DoubleType()) for c in MEASUREMENT_COLUMNS]
)


@F.pandas_udf(GRADED_ASSESSMENT)
def graded_message_assessment(values: pd.Series) -> pd.DataFrame:
    """Vectorized :func:`assess_graded_message` over a batch of message values."""
    rows = [assess_graded_message(v) for v in values]
    out = pd.DataFrame(rows, columns=["is_object", "has_raw", "raw_is_object", "grade_code", *MEASUREMENT_COLUMNS])
    out["grade_code"] = out["grade_code"].astype("Int32")
    return out


# Marked so that Spark parses each message once instead of again for every filter on the result.
graded_message_assessment = graded_message_assessment.asNondeterministic()


def measurements_json(prefix: str | None = None) -> Column:
    """The eleven measurements as one JSON object with their member names.

    Nulls are written as JSON null rather than omitted.
    """
    fields = [F.col(f"{prefix}.{c}" if prefix else c).alias(member) for c, member in MEASUREMENTS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
