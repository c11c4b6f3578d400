"""Trails of fraudulent money through later transfers."""

from __future__ import annotations

import os
import random

import pytest
from conftest import assert_same_rows, oracle

from refinery.plans.money_trail import MONEY_TRAIL_SQL, fraud_money_trail, money_trail

SCHEMA = "step int, nameOrig string, nameDest string, isFraud int"


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_trails_in_the_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(fraud_money_trail(spark, folder).collect(), oracle(folder, MONEY_TRAIL_SQL))


def test_money_moves_on_only_at_a_later_step(spark, workdir):
    rows = [(5, "A", "B", 1), (5, "B", "C", 0), (7, "B", "D", 0), (9, "D", None, 0), (6, "E", None, 1)]
    got = money_trail(spark.createDataFrame(rows, SCHEMA), workdir).collect()
    assert_same_rows(got, [("B", 5, 1), ("D", 7, 2)])


def test_an_earlier_arrival_over_more_transfers_opens_earlier_ones(spark, workdir):
    direct = [(1, "A", "B", 1), (9, "B", "Z", 0)]
    detour = [(2, "B", "C", 0), (3, "C", "Z", 0), (4, "Z", "Y", 0), (4, "Z", "Y", 0), (10, "Z", "Y", 0)]
    got = money_trail(spark.createDataFrame(direct + detour, SCHEMA), workdir).collect()
    # Z is two transfers away at step 9, but reached at 3 over C; only then can it have paid Y at 4.
    assert_same_rows(got, [("B", 1, 1), ("C", 2, 2), ("Z", 3, 2), ("Y", 4, 3)])


@pytest.mark.parametrize("seed", [1, 2])
def test_dense_transfers_equal_all_trails(spark, workdir, seed):
    draw = random.Random(seed)
    names = [f"C{k}" for k in range(40)] + [None]
    rows = [(draw.randint(1, 60), draw.choice(names[:-1]), draw.choice(names), int(k < 2)) for k in range(260)]
    table = os.path.join(workdir, "tables", "money_transfers.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(table)
    sql = MONEY_TRAIL_SQL.replace("money_transfers", f"read_parquet('{table}/*.parquet')")
    got = money_trail(spark.read.parquet(table), os.path.join(workdir, "run")).collect()
    assert max(r.hops for r in got) > 2
    assert_same_rows(got, oracle(os.path.join(workdir, "run"), sql))


def test_no_fraud_gives_no_accounts(spark, workdir):
    assert money_trail(spark.createDataFrame([(1, "A", "B", 0)], SCHEMA), workdir).collect() == []
