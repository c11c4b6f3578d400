"""Plan checks: table jobs stay on the JVM and never window over all rows in one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from refinery.plans import customers


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scan_prunes_columns(spark, small_tables):
    plan = _plan(customers.duplicate_user_versions(spark, small_tables))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "income" not in scan and "city" not in scan


def test_version_history_shuffles_whole_rows_twice(spark, small_tables):
    lines = _plan(customers.customer_version_history(spark, small_tables)).splitlines()
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert sum("income" in below for below in shuffled) == 2


def test_column_profile_holds_one_column_at_a_time(spark, small_tables):
    plan = _plan(customers.landing_column_profile(spark, small_tables))
    assert "Expand" not in plan
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert len(scans) == 8 and not any("," in columns for columns in scans)
