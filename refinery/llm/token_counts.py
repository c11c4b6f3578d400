"""Token counts under a unigram vocabulary, scored once per shared prefix.

The distinct words of a slice of texts form a trie.  Level by level, each node
gets the best score of any way to split its prefix into vocabulary pieces,
from the scores of the nodes above it; a word's last node holds its number of
tokens, which every occurrence of the word then adds to its document.

Long words, such as lines of a script without spaces, are first cut wherever no
vocabulary piece could lie across; the parts count on their own in the trie.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.kneser_ney import HashTable
from refinery.llm.storage import Shared
from refinery.llm.text import SPACED_AS_IS, mix, slices, utf8, words
from refinery.sources.tables import read_parquet, table_path

#: Words of more bytes are cut into parts first; parts that stay longer are scored piece by piece.
DEEPEST = 64
#: Long words are cut in blocks of about so many bytes.
BLOCK_BYTES = 1_000_000
SLICE_BYTES = 8_000_000
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece model with log-probabilities; a space stands for the start of a word.

    Models that only rank their pieces, as BPE ones do, get the probabilities
    that Zipf's law gives those ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [
        k for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]
    scores = {k: model.get_score(k) for k in usable}
    if all(score == int(score) for score in scores.values()):
        total = math.log(sum(1 / (rank + 1) for rank in range(len(usable))))
        ranked = sorted(usable, key=lambda k: -scores[k])
        scores = {k: -math.log(rank + 1) - total for rank, k in enumerate(ranked)}
    return {model.id_to_piece(k).replace("▁", " ").encode(): score for k, score in scores.items()}


class Vocabulary:
    """Pieces by length and hash; a byte that no piece covers is a token of its own."""

    def __init__(self, pieces: Mapping[bytes, float]):
        self.pieces = dict(pieces)
        self.unknown = min(self.pieces.values(), default=0.0) - 10.0
        by_length: dict[int, dict[int, float]] = {}
        beginnings: dict[int, dict[int, float]] = {}
        for piece, score in self.pieces.items():
            value = 0
            for size, byte in enumerate(piece, 1):
                value = (value * int(_BASE) + byte + 1) % (1 << 64)
                beginnings.setdefault(size, {}).setdefault(value, math.nan)
            by_length.setdefault(len(piece), {})[value] = beginnings[len(piece)][value] = score
        self.tables, self.beginnings = (
            {
                size: HashTable(mix(np.array(list(found), np.uint64)), np.array(list(found.values()))[:, None])
                for size, found in sorted(lengths.items())
            }
            for lengths in (by_length, beginnings)
        )

    def count_one(self, word: bytes) -> int:
        """Tokens of a single word, without the trie."""
        best, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            options = [(best[end - 1] + self.unknown, -(end - 1))]
            for size in self.tables:
                if size <= end and (score := self.pieces.get(word[end - size : end])) is not None:
                    options.append((best[end - size] + score, -(end - size)))
            score, start = max(options)
            best.append(score)
            tokens.append(tokens[-start] + 1)
        return tokens[-1]

    def count(self, body: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as byte ranges of ``body``; a space precedes each."""
        length = stop - start + 1
        out = np.zeros(len(start), np.int64)
        short, long = np.flatnonzero(length <= DEEPEST), np.flatnonzero(length > DEEPEST)
        out[short] = self._count_in_trie(body, start[short] - 1, length[short], spaced=True)
        block = np.cumsum(length[long]) // BLOCK_BYTES
        for some in np.split(long, np.flatnonzero(np.diff(block)) + 1):
            if len(some):
                out[some] = self._count_long([b" " + body[start[k] : stop[k]].tobytes() for k in some])
        return out

    def _pieces_in(self, body: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, stop and score of every piece found in ``body``, by stop; none reaches beyond its start's ``end``."""
        at, value = np.arange(len(body)), np.zeros(len(body), np.uint64)
        found = [(at[:0], at[:0], np.empty(0, np.float32))]
        for size, table in self.beginnings.items():
            inside = at + size <= end[at]
            at, value = at[inside], value[inside]
            value = value * _BASE + body[at + size - 1] + np.uint64(1)
            index = table.find(mix(value))
            begun = index >= 0
            at, value, score = at[begun], value[begun], table.values[index[begun], 0]
            whole = ~np.isnan(score)
            found.append((at[whole], at[whole] + size, score[whole]))
        start, stop, score = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.argsort(stop, kind="stable")
        return start[order], stop[order], score[order]

    def _count_long(self, long: list[bytes]) -> np.ndarray:
        """Tokens of each long word, cut wherever no piece lies across."""
        body = np.frombuffer(b"".join(long), np.uint8)
        ends = np.cumsum([len(word) for word in long])
        start, stop, score = self._pieces_in(body, np.repeat(ends, np.diff(ends, prepend=0)))
        across = np.bincount(start + 1, minlength=len(body) + 1) - np.bincount(stop, minlength=len(body) + 1)
        cut = np.flatnonzero(np.cumsum(across)[:-1] == 0)
        length = np.diff(cut, append=len(body))
        tokens = np.ones(len(cut), np.int64)
        part = np.flatnonzero((length > 1) & (length <= DEEPEST))
        tokens[part] = self._count_in_trie(body, cut[part], length[part])
        for k in np.flatnonzero(length > DEEPEST):
            a, b = np.searchsorted(stop, [cut[k], cut[k] + length[k]], side="right")
            tokens[k] = self._count_from(start[a:b] - cut[k], stop[a:b] - cut[k], score[a:b], int(length[k]))
        return np.bincount(np.searchsorted(ends, cut, side="right"), tokens, minlength=len(long)).astype(np.int64)

    def _count_from(self, start: np.ndarray, stop: np.ndarray, score: np.ndarray, length: int) -> int:
        """Tokens of the best way through the pieces found in one part."""
        best, tokens = [0.0], [0]
        first = np.searchsorted(stop, np.arange(1, length + 2)).tolist()
        starts, scores = start.tolist(), score.tolist()
        for end in range(1, length + 1):
            top, origin = best[-1] + self.unknown, end - 1
            for k in range(first[end - 1], first[end]):
                option = best[starts[k]] + scores[k]
                if option > top or (option == top and starts[k] < origin):
                    top, origin = option, starts[k]
            best.append(top)
            tokens.append(tokens[origin] + 1)
        return tokens[-1]

    def _count_in_trie(self, body: np.ndarray, start: np.ndarray, length: np.ndarray, *, spaced: bool = False) -> np.ndarray:
        """Tokens of each string of ``body``; if ``spaced``, a space stands for its first byte."""
        out = np.zeros(len(start), np.int64)
        word = np.arange(len(start))
        node = [np.zeros(len(word), np.int64)]  # of each word's prefix, by depth
        prefix = [np.zeros(len(word), np.uint64)]
        best, tokens = [np.zeros(1)], [np.zeros(1, np.int64)]
        power = [np.uint64(1)]
        for depth in range(1, int(length.max(initial=0)) + 1):
            live = length >= depth
            if not live.all():
                word, start, length = word[live], start[live], length[live]
                node, prefix = [x[live] for x in node], [x[live] for x in prefix]
            byte = np.full(len(word), 32, np.uint8) if spaced and depth == 1 else body[start + depth - 1]
            prefix.append(prefix[-1] * _BASE + byte + np.uint64(1))
            power.append(np.uint64(int(power[-1]) * int(_BASE) % (1 << 64)))
            _, first, inverse = np.unique(prefix[-1], return_index=True, return_inverse=True)
            node.append(inverse)
            above = node[depth - 1][first]
            score, count = best[-1][above] + self.unknown, tokens[-1][above] + 1
            for size, table in self.tables.items():
                if size > depth:
                    break
                piece = mix(prefix[depth][first] - prefix[depth - size][first] * power[size])
                found = table.find(piece)
                hit = np.flatnonzero(found >= 0)
                above = node[depth - size][first[hit]]
                option = best[depth - size][above] + table.values[found[hit], 0]
                better = option > score[hit]
                hit, above = hit[better], above[better]
                score[hit], count[hit] = option[better], tokens[depth - size][above] + 1
            best.append(score)
            tokens.append(count)
            ends = length == depth
            out[word[ends]] = count[inverse[ends]]
        return out


def count_tokens(
    docs: DataFrame, pieces: Mapping[bytes, float], *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_words, n_tokens)`` for each row.

    Words are runs of anything but ASCII white space, which itself costs no
    token.  Null and empty texts have none of either.
    """
    shared = Shared(docs.sparkSession, Vocabulary(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.load()
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1)[a:b]
                found = words(texts, SPACED_AS_IS)
                _, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
                each = vocabulary.count(utf8(texts)[0], found.start[first], found.stop[first])
                total = np.bincount(found.row, each[inverse], minlength=b - a).astype(np.int64)
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(found.counts), pa.array(total)], names=["id", "n_words", "n_tokens"]
                )

    out = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return out.mapInArrow(count, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, under the 32,000 pieces in the folder ``TOKENIZER_DIR`` unless told otherwise."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_parquet(spark, table_path(tables_dir, "documents")), read_vocabulary(path))
