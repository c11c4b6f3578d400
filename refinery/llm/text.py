"""Vectorised words, hashes and n-grams over whole Arrow batches of texts.

Python code that runs inside Spark tasks works on slices of a few megabytes:
all texts of a slice are one byte array, and words, hashes and shingles come
from array operations instead of a loop over rows.  A text is never cut; one
that is longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


class _Tables(dict):
    """Lookup tables built on first use in each task; they don't travel with the functions that use them."""

    def __reduce__(self):
        return _Tables, ()


_tables = _Tables()


def _byte_table(separators: bytes, *, lower: bool = True) -> np.ndarray:
    """Code of each byte: A-Z as a-z, 0 for separators, else the byte plus one."""
    codes = np.arange(1, 257, dtype=np.uint16)
    if lower:
        codes[ord("A") : ord("Z") + 1] += 32
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _byte_table(b" \t\n\v\f\r")
SPACED_AS_IS = _byte_table(b" \t\n\v\f\r", lower=False)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def gram_hash(symbols: list[np.ndarray]) -> np.ndarray:
    """Hash of the sequences that hold one element of each array."""
    out = symbols[0].copy()
    for following in symbols[1:]:
        out *= _GRAM
        out += following
    return mix(out)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < size:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """Words of a slice of texts: 64-bit hashes, the row each belongs to, and its bytes' place."""

    rows: int
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray | None = None
    stop: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of a row, and the first word's index."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        last = len(self.hashes) - n + 1
        hashes = gram_hash([self.hashes[k : k + last] for k in range(n)])
        at = np.flatnonzero(self.row[:last] == self.row[n - 1 :])
        return hashes[at], at


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each."""
    ends = np.asarray(offsets(texts)[1:])
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else offsets(texts)[0]
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop
        start = stop


def offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each row starts and ends; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(texts: pa.Array, table: np.ndarray) -> Words:
    """Hashes of all words, lower-cased in A-Z, under a byte table above."""
    body, bounds = utf8(texts)
    codes = table[body]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(body))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _power_tables(len(body) + 1)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(codes * up[: len(body)], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * down[starts])
    row = np.searchsorted(bounds, starts, side="right") - 1
    return Words(len(texts), hashes, row, starts, ends + 1)


def runs(rows: np.ndarray) -> np.ndarray:
    """Start of every run of equal values."""
    if not len(rows):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])


def shingles(texts: pa.Array, n: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, sorted within a row, and their rows.

    A text of fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    found = words(texts, table)
    counts = found.counts
    parts, rows = [], []
    for size in range(1, n + 1):
        hashes, at = found.grams(size)
        row = found.row[at]
        if size < n:
            short = counts[row] == size
            hashes, row = hashes[short] + np.uint64(size), row[short]
        parts.append(hashes)
        rows.append(row)
    hashes, row = np.concatenate(parts), np.concatenate(rows)
    if not len(row):
        return hashes, row
    if (counts[counts > 0] < n).any():
        order = np.argsort(row, kind="stable")
        hashes, row = hashes[order], row[order]
    starts = runs(row)
    for a, b in zip(starts, np.r_[starts[1:], len(row)], strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(row), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[keep], row[keep]


def list_column(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """Values by row (sorted) as a list column."""
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def set_sums(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """Two sums per row that tell different sets of hashes apart; 0 for empty sets."""
    sums = np.zeros((2, n), np.uint64)
    starts = runs(rows)
    if len(starts):
        sums[0, rows[starts]] = np.add.reduceat(mix(hashes), starts)
        sums[1, rows[starts]] = np.add.reduceat(hashes, starts)
    return pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64))


def shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    """``(id, shingles)``: the full set of ``n``-word shingles of every ``(id, text)`` row."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                hashes, row = shingles(batch.column(1)[a:b], n, SPACED)
                yield pa.record_batch([batch.column(0)[a:b], list_column(hashes, row, b - a)], names=["id", "shingles"])

    return texts.mapInArrow(collect, "id long, shingles array<long>")


def with_starts(sequence: Words, n: int) -> Words:
    """The same symbols with ``n`` boundary symbols (hash 0) before each row."""
    place = np.arange(len(sequence.hashes)) + (sequence.row + 1) * n
    hashes = np.zeros(len(sequence.hashes) + sequence.rows * n, np.uint64)
    hashes[place] = sequence.hashes
    row = np.repeat(np.arange(sequence.rows), sequence.counts + n)
    return Words(sequence.rows, hashes, row)


def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    if "letters" in _tables:
        return _tables["letters"]
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(points.view("U1")))
    out = np.zeros(len(points), np.uint32)
    out[letters] = [ord(c) if len(c := chr(p).lower()) == 1 else p for p in letters.tolist()]
    _tables["letters"] = out
    return out


def letters(texts: pa.Array) -> Words:
    """Lower-case letters of each text, with one space (1) for every run of anything else."""
    if texts.null_count:
        texts = texts.fill_null("")
    body, bounds = utf8(texts)
    begins = (body & 0xC0) != 0x80
    points = np.frombuffer(body.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.zeros(len(body) + 1, np.int64)
    np.cumsum(begins, out=before[1:])
    row = np.repeat(np.arange(len(texts)), np.diff(before[bounds]))
    symbols = _letters()[points]
    keep = symbols != 0
    keep[1:] |= (symbols[:-1] != 0) & (row[1:] == row[:-1])
    symbols = np.maximum(symbols[keep], 1).astype(np.uint64)
    return Words(len(texts), symbols, row[keep])
