"""Each job with equivalent SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, oracle

from refinery.plans import customers


def test_daily_upserts_match_silver(spark, small_tables):
    got = customers.silver_upsert_batches(spark, small_tables).collect()
    assert_same_rows(got, oracle(small_tables, customers.SILVER_CUSTOMERS_SQL))
