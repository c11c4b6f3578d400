"""Files as other programs write them, and layouts that let readers skip files."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, oracle

from refinery.plans import customers
from refinery.sources.nanoseconds import load_parquet
from refinery.sources.tables import load_text_lines


def test_lines_keep_their_numbers_in_files_read_in_pieces(spark, workdir):
    # Made-up lines: odd characters, carriage returns and empty lines, the last ones included.
    texts = {
        "a b/50%+1.txt": [f"line {k} " + "é" * (k % 40) for k in range(3000)],
        "c.txt": ["", "x\r", " ", " y", "", ""],
        "d/empty.txt": [],
    }
    folder = os.path.join(workdir, "logs")
    for name, lines in texts.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
            file.write("".join(f"{line}\n" for line in lines))
    settings = {"spark.sql.files.maxPartitionBytes": "7001", "spark.sql.files.openCostInBytes": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        loaded = load_text_lines(spark, folder, os.path.join(workdir, "lines"))
    finally:
        for key in settings:
            spark.conf.unset(key)
    expected = [(name, k, line) for name, lines in texts.items() for k, line in enumerate(lines, 1)]
    assert sorted(map(tuple, loaded.collect())) == sorted(expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_in_any_unit_load_unchanged(spark, workdir, zone):
    times = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(2024, 3, 10, 2, 30), None, datetime(1700, 1, 1, 0, 0, 0, 1)]
    far = [datetime(9999, 12, 31, 23, 59, 59), datetime(1, 1, 1)]
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    rows = []
    for name, unit, values in (("a b", "ns", times), ("b", "us", times), ("c", "us", far)):
        nulls = [None] * len(values)
        columns = {f.name: nulls for f in customers.LANDING_SCHEMA}
        table = pa.table(
            {c: pa.array(v, pa.string() if c in ("city", "product_category") else pa.float64() if c == "income" else pa.int64())
             for c, v in columns.items()}
        )
        for c in ("last_purchase", "ingested_at"):
            table = table.set_column(table.schema.get_field_index(c), c, pa.array(values, pa.timestamp("us")).cast(pa.timestamp(unit)))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
        rows += values
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for _ in range(2):
            bronze = load_parquet(spark, folder, os.path.join(workdir, "bronze"), customers.LANDING_SCHEMA)
        got = bronze.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert Counter(r.last_purchase for r in got) == Counter(r.ingested_at for r in got) == Counter(rows)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_lookups_skip_most_files(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in customers.silver_lookup_layout(spark, folder).collect()]
    assert_same_rows([r[:-1] for r in rows], oracle(folder, customers.SILVER_CUSTOMERS_SQL))
    files: dict[str, list[tuple]] = {}
    for row in rows:
        files.setdefault(row[-1], []).append(row)
    assert len(files) >= 16
    for column in (0, 6):
        values = [[r[column] for r in held] for held in files.values()]
        known = [[v for v in held if v is not None] for held in values]
        ranges = [(min(held), max(held)) for held in known if held]
        opened = Counter()
        for value, n in Counter(r[column] for r in rows).items():
            needed = sum(None in held for held in values) if value is None else sum(a <= value <= b for a, b in ranges)
            opened[column] += n * needed
        assert opened[column] / len(rows) / len(files) < 0.3
