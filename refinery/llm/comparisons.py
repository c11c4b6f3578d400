"""Comparing the members of clusters of any size, at a cost that grows with their number.

A cluster that fits in one task is compared there as a whole.  A larger one is
dealt into blocks, and a few of its members, the pivots, visit every block, so
members of different blocks that resemble a pivot end up in one group.  Only
members that are then still outside their cluster's largest group are compared
with everyone else.  Tasks return each member's group, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.storage import only, Scratch, without

PIVOTS = 16


def _share(*salt: str | int) -> Column:
    """A repeatable pseudo-random number of a member."""
    return F.xxhash64("id", *(F.lit(s) if isinstance(s, int) else F.col(s) for s in salt))


def _block(turn: int) -> Column:
    return F.pmod(_share(turn), F.col("blocks")).cast("int")


def _all(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _visits(candidates: Column, many: Column, turn: int) -> Column:
    """The blocks a member is compared in: all for some ``PIVOTS`` of the ``many`` candidates, else its own."""
    chosen = F.pmod(_share(turn, 1), F.ceil(many / PIVOTS)) == 0
    return F.when(candidates & chosen, _all("blocks")).otherwise(F.array(_block(turn)))


def _everyone(turn: int) -> Column:
    """Tasks in which every guest meets every member; guests are dealt into parties, one a task."""
    member = F.transform(_all("parties"), lambda party: F.struct(_block(turn).alias("block"), party.alias("party")))
    own = F.pmod(_share(turn, 2), F.col("parties")).cast("int")
    guest = F.transform(_all("blocks"), lambda block: F.struct(block.alias("block"), own.alias("party")))
    return F.when(F.col("guest"), F.array_union(member, guest)).otherwise(member)


def linked_groups(
    members: DataFrame, load: Column, compare: Callable[[pa.Table], pa.Table], scratch: Scratch, *, disjoint: bool = False
) -> DataFrame:
    """``(node, root)`` for all members that links inside clusters connect to a smaller id.

    ``members`` has ``id``, ``cluster`` and what ``compare`` reads; an id may be
    in several clusters, unless these are ``disjoint``.  ``load`` is the share of a task that a member fills.
    ``compare`` gets the members of one or more clusters and returns ``(a, b)``,
    a member and the smallest id it is connected to there.
    """
    columns = members.columns

    def compared(tasks: DataFrame) -> DataFrame:
        return tasks.select(*columns, "task").groupBy("task").applyInArrow(compare, "a long, b long")

    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(load).alias("load")).where("n > 1")
    sizes = scratch.keep(sizes.select("cluster", "n", "load", F.ceil("load").cast("int").alias("blocks")))
    packs = 1 + int(sizes.where("blocks = 1").agg(F.sum("load")).first()[0] or 0)
    small = members.join(sizes.where("blocks = 1").select("cluster"), "cluster", "left_semi")
    links = scratch.keep(compared(small.withColumn("task", F.pmod(F.xxhash64("cluster"), F.lit(packs)))))
    whole = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    if sizes.where("blocks > 1").isEmpty():
        return whole if disjoint else connected_components(links, scratch)
    if disjoint:  # what one task compared is final
        return whole.unionByName(_large_groups(members, sizes, load, links.limit(0), compared, scratch))
    return _large_groups(members, sizes, load, links, compared, scratch)


def _large_groups(
    members: DataFrame,
    sizes: DataFrame,
    load: Column,
    links: DataFrame,
    compared: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """``(node, root)`` over ``links`` and those inside clusters that are larger than a task."""

    large = scratch.keep(members.join(sizes.where("blocks > 1").drop("load"), "cluster").withColumn("load", load))
    visits = F.explode(_visits(F.lit(True), F.col("n"), 0)).alias("block")
    blocks = large.select("*", visits).withColumn("task", F.xxhash64("cluster", "block"))
    roots = connected_components(links.unionByName(compared(blocks)), scratch)
    turn, before = 0, None
    while True:
        turn += 1
        grouped = large.select("id", "cluster", "load").join(roots, F.col("id") == F.col("node"), "left")
        grouped = grouped.select("id", "cluster", "load", F.coalesce("root", "id").alias("root"))
        groups = grouped.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("load").alias("load"))
        guests = groups.groupBy("cluster").agg(
            F.max_by("root", F.struct("n", "root")).alias("main"),
            (F.sum("n") - F.max("n")).alias("guests"),
            (F.sum("load") - F.max_by("load", F.struct("n", "root"))).alias("guest_load"),
        )
        # One row for each cluster larger than a task, so a few files hold them.
        guests = scratch.keep(guests.where("guests > 0").coalesce(guests.sparkSession.sparkContext.defaultParallelism))
        left, most = guests.agg(F.sum("guests"), F.max("guest_load")).first()
        if not left:
            return roots
        apart = guests.select("cluster", "main", "guests", F.greatest(F.ceil("guest_load"), F.lit(1)).cast("int").alias("parties"))
        now = large.join(apart, "cluster").join(roots, F.col("id") == F.col("node"), "left")
        now = now.withColumn("guest", F.coalesce("root", "id") != F.col("main"))
        last = most <= 1 or (before is not None and 2 * left > before)
        if last:
            places = now.select("*", F.explode(_everyone(turn)).alias("place"))
            tasks = places.withColumn("task", F.xxhash64("cluster", "place.block", "place.party"))
        else:
            places = now.select("*", F.explode(_visits(F.col("guest"), F.col("guests"), turn)).alias("block"))
            tasks = places.withColumn("task", F.xxhash64("cluster", "block"))
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected_components(links.unionByName(compared(tasks)), scratch)
        if last:
            return roots
        before = left


_SET = ["set_a", "set_b", "n_shingles"]


def equal_sets(signed: DataFrame) -> DataFrame:
    """Every distinct non-empty set of ``signed(id, n_shingles, set_a, set_b)`` with ``first``, the least id that has it."""
    return signed.where("n_shingles > 0").groupBy(*_SET).agg(F.min("id").alias("first"))


def of_leaders(signed: DataFrame, same: DataFrame) -> DataFrame:
    """One row for each distinct set."""
    return signed.join(same.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])


def of_leaders_in_place(signed: DataFrame, same: DataFrame, scratch: Scratch) -> DataFrame:
    """As ``of_leaders``, for wide rows: only those of copies and of repeated ids are moved."""
    copies = signed.select("id", *_SET).join(same, _SET).where("id <> first").select("id")
    repeated = signed.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    odd = scratch.keep(copies.unionByName(repeated).where("id is not null").distinct())
    usual = without(signed.where("id is not null and n_shingles > 0"), odd)
    return usual.unionByName(of_leaders(only(signed, odd), same))


def groups_of_all(signed: DataFrame, same: DataFrame, roots: DataFrame, id_col: str) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` of every row, from the groups of the distinct sets."""
    component = F.coalesce("root", "node")
    return (
        signed.select("id", *_SET)
        .join(same, _SET, "left")
        .select("id", "n_shingles", F.coalesce("first", "id").alias("node"))
        .join(roots, "node", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )
