"""Validation, decoding and auditing of wine measurement messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.wine import (
    GOOD_GRADE,
    GRADE_NAMES,
    MEASUREMENT_COLUMNS,
    graded_message_assessment,
    grade_name,
    raw_message_assessment,
)

IDENTITY = ("topic", "partition", "offset")


def assess_raw(messages: DataFrame) -> DataFrame:
    """Identity, rejection reason (null when valid) and decoded measurements."""
    assessment = raw_message_assessment(F.col("value")).alias("v")
    return messages.select(*IDENTITY, assessment).select(*IDENTITY, "v.*")


def decode_raw(messages: DataFrame) -> DataFrame:
    """Valid raw messages as typed rows: identity and eleven measurements."""
    return assess_raw(messages).where(F.col("reason").isNull()).select(*IDENTITY, *MEASUREMENT_COLUMNS)


def valid_raw(messages: DataFrame) -> DataFrame:
    """Valid raw messages as they came, envelope and bytes unchanged."""
    assessed = messages.withColumn("_assessment", raw_message_assessment(F.col("value")))
    return assessed.where(F.col("_assessment.reason").isNull()).drop("_assessment")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One message per set with equal topic, partition, key and value bytes, however far apart they lie.

    On a stream the sets seen so far are kept in state, as one digest each
    rather than the bytes themselves; a restart goes on from there.
    """
    digest = F.sha2(F.concat(F.sha2(F.coalesce("key", F.lit(b"")), 256).cast("binary"), F.coalesce("value", F.lit(b""))), 256)
    told_apart = messages.withColumn("_digest", F.unhex(digest))
    return told_apart.dropDuplicates(["topic", "partition", "_digest"]).drop("_digest")


def reject_raw(messages: DataFrame) -> DataFrame:
    """Invalid raw messages with the first reason that applies."""
    return assess_raw(messages).where(F.col("reason").isNotNull()).select(*IDENTITY, "reason")


def repeated_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of messages with equal topic, partition, key and value bytes.

    Grouping on the byte columns is a hash aggregate with map-side partial
    results, so a value repeated very often still crosses the shuffle once
    per task.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "key", "value")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("topic", "partition", "first_offset", "last_offset", "copies")
    )


def assess_graded(messages: DataFrame) -> DataFrame:
    """Identity plus parsed grade code, flags and raw measurements."""
    assessment = graded_message_assessment(F.col("value")).alias("g")
    return messages.select(*IDENTITY, assessment).select(*IDENTITY, "g.*")


def graded_labels(messages: DataFrame) -> DataFrame:
    """Every message's grade code and grade name (null when it has none)."""
    assessed = assess_graded(messages)
    return assessed.select(*IDENTITY, "grade_code", grade_name(F.col("grade_code")).alias("grade"))


def counted_grades(assessed: DataFrame) -> DataFrame:
    """Messages that count: an object with ``raw`` and a named grade."""
    known = F.col("grade_code").between(min(GRADE_NAMES), max(GRADE_NAMES))
    return assessed.where(F.col("is_object") & F.col("has_raw") & known).withColumn(
        "grade", grade_name(F.col("grade_code"))
    )


def good_feed(assessed: DataFrame) -> DataFrame:
    """Counted messages graded good or better whose ``raw`` is an object."""
    good = counted_grades(assessed).where((F.col("grade_code") >= GOOD_GRADE) & F.col("raw_is_object"))
    return good.select(*IDENTITY, *MEASUREMENT_COLUMNS, F.col("grade").alias("quality"))
