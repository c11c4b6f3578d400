"""Main text of web pages by boosted trees over the nodes of their element tree.

Every block element is described by its text, links, depth, siblings and the
words in its tag and attributes, and a gradient-boosted model estimates whether
it holds main text.  A page is decoded from the root down: an element can only
stay if its parent does, and the choice with the highest total wins, so an
article never survives inside a rejected menu.

The model is learned from pages that mark their article with ``<article>`` or
``<main>``.  Each also serves in a second form, with the marks replaced by
plain ``div`` elements of telling class names and with added notices, forms
and reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch, Shared
from refinery.sources.tables import read_parquet, table_path

#: Pages that the model is learned from at most.
TRAINING_PAGES = 300
TREES, TREE_DEPTH = 10, 4

#: Elements whose content is never text to read.
SILENT = frozenset("script style title template noscript svg select textarea iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var br img wbr".split()
)
#: Elements that end an open paragraph, and those that end an open element of their own kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Words in tags, classes and ids that go with main text, and with what surrounds it.
CONTENT_HINTS = frozenset("article main post content entry story body text blog news page".split())
OTHER_HINTS = frozenset(
    "nav navigation menu header footer sidebar aside ad ads advert advertisement advertising banner promo promotion"
    " sponsor sponsored cookie cookies notice consent popup modal overlay newsletter subscribe subscription signup"
    " form search login comment comments reply replies discussion disqus share sharing social related recommended"
    " breadcrumb breadcrumbs pagination pager widget toolbar copyright disclaimer dialog button complementary".split()
)
FEATURES = 14


class _Page(HTMLParser):
    """Block elements of a page with their text runs; inline elements belong to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.hints = [-1], ["root"], [(0, 0)]
        self.depth, self.marked = [0], [False]
        self.links, self.runs = [0], []
        self._open, self._silent, self._link = [0], None, 0
        self._fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._silent:
            return
        if tag in SILENT:
            self._silent = tag
        elif tag in INLINE:
            self._link += tag == "a"
            if tag == "br":
                self.handle_data(" ")
        elif tag not in VOID:
            top = self._open[-1]
            if self.tag[top] == "p" or (tag in SELF_CLOSING and self.tag[top] == tag):
                self._open.pop()
            words = {tag}
            marked = self.marked[self._open[-1]] or tag in ("article", "main")
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    words.update(re.split(r"[^a-z]+", value.lower()))
                elif name == "data-main-text":
                    marked = value == "1"
            self.parent.append(self._open[-1])
            self.depth.append(self.depth[self._open[-1]] + 1)
            self.tag.append(tag)
            self.hints.append((len(words & CONTENT_HINTS), len(words & OTHER_HINTS)))
            self.marked.append(marked)
            self.links.append(0)
            self._open.append(len(self.tag) - 1)
            self._link = 0
            self._fresh = True
        else:
            self._fresh = True

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag == self._silent:
                self._silent = None
        elif tag in INLINE:
            self._link = max(0, self._link - (tag == "a"))
        else:
            for at in range(len(self._open) - 1, 0, -1):
                if self.tag[self._open[at]] == tag:
                    del self._open[at:]
                    self._link = 0
                    break
            self._fresh = True

    def handle_data(self, data: str) -> None:
        if self._silent:
            return
        node = self._open[-1]
        if self._fresh or not self.runs:
            self.runs.append([node, []])
            self._fresh = False
        self.runs[-1][1].append(data)
        if self._link:
            self.links[node] += len(data)

    def blocks(self) -> list[tuple[int, str]]:
        """Text blocks in page order with the element that holds each."""
        joined = ((node, " ".join("".join(parts).split())) for node, parts in self.runs)
        return [(node, block) for node, block in joined if block]


def _features(page: _Page, blocks: list[tuple[int, str]]) -> np.ndarray:
    """One row of numbers for each element of a page."""
    n = len(page.parent)
    parent, depth = np.array(page.parent), np.array(page.depth)
    own, marks = np.zeros(n), np.zeros(n)
    for node, block in blocks:
        own[node] += len(block)
        marks[node] += block.count(".") + block.count(",")
    sums = np.column_stack([own, marks, np.array(page.links, float), np.ones(n)])
    above = np.array(page.hints, float)
    before = np.concatenate([[0.0], np.cumsum(own)[:-1]])
    for node in range(n - 1, 0, -1):
        sums[parent[node]] += sums[node]
    for node in range(1, n):
        above[node] += above[parent[node]]
    hints = np.array(page.hints, float)
    text, size = sums[:, 0], np.maximum(sums[:, 0], 1)
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=n)[up] if n > 1 else np.zeros(n)
    return np.column_stack(
        [
            np.log1p(text), np.log1p(own), sums[:, 1] / size, np.minimum(sums[:, 2] / size, 1), sums[:, 3] / size,
            depth, hints[:, 0], hints[:, 1], above[:, 0] - hints[:, 0], above[:, 1] - hints[:, 1],
            siblings, text / np.maximum(text[up], 1), text / max(text[0], 1), before / max(text[0], 1),
        ]
    )


def _second_form(html: str, seed: int) -> str:
    """The page without telling elements, and with other things around and inside its article."""
    content, other = sorted(CONTENT_HINTS), sorted(OTHER_HINTS)
    body = re.search(r"(?is)<(article|main)\b[^>]*>(.*?)</\1>", html)
    said = re.sub(r"<[^>]*>", " ", body[2])[: 200 + seed % 400] if body else ""
    extra = [f'<div class="{other[(seed + 7 * k) % len(other)]}" data-main-text="0"><p>{said}</p></div>' for k in range(3)]
    opened = f'{extra[0]}<div class="{content[seed % len(content)]}" data-main-text="1">'
    html = re.sub(r"(?i)<(article|main)\b[^>]*>", lambda _: opened, html)
    html = re.sub(r"(?i)</(article|main)>", lambda _: f"{extra[1]}</div>{extra[2]}", html)
    return re.sub(r"(?i)<(/?)(nav|header|footer|aside)\b", lambda m: f'<{m[1]}div{"" if m[1] else f" class={m[2]}"}', html)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of all elements of training pages, labelled 1 if they hold marked text."""
    for batch in batches:
        rows, labels = [np.empty((0, FEATURES))], [np.empty(0)]
        for k, html in enumerate(batch.column(0).to_pylist()):
            for form in (html, _second_form(html, len(html) + k)):
                page = _Page(form)
                if not any(page.marked):
                    continue
                blocks = page.blocks()
                label = np.array([bool(m) for m in page.marked], float)
                for node in range(len(label) - 1, 0, -1):
                    if label[node]:
                        label[page.parent[node]] = 1
                rows.append(_features(page, blocks))
                labels.append(label)
        table = np.concatenate(rows)
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * FEATURES), pa.array(table.reshape(-1)))
        yield pa.record_batch([values, pa.array(np.concatenate(labels))], names=["values", "label"])


class BoostedTrees:
    """A fitted ensemble as arrays, which scores many rows at once."""

    def __init__(self, trees: list[tuple[np.ndarray, ...]], weights: list[float]):
        self.trees, self.weights = trees, weights

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for (feature, limit, left, right, value), weight in zip(self.trees, self.weights, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                lower = rows[np.arange(len(rows)), feature[at]] <= limit[at]
                at = np.where(lower, left[at], right[at])
            total += weight * value[at]
        return total


def _as_arrays(root) -> tuple[np.ndarray, ...]:
    """Feature, threshold, children and value of every node of a fitted tree; leaves lead to themselves."""
    nodes, queue = [], [root]
    while len(nodes) < len(queue):
        node, at = queue[len(nodes)], len(nodes)
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes.append((split.featureIndex(), split.threshold(), len(queue), len(queue) + 1, 0.0))
            queue += [node.leftChild(), node.rightChild()]
        else:
            nodes.append((0, 0.0, at, at, node.prediction()))
    columns = zip(*nodes, strict=True)
    return tuple(np.array(c, kind) for c, kind in zip(columns, (int, float, int, int, float), strict=True))


def train(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html") -> BoostedTrees | None:
    """Learn from at most about ``TRAINING_PAGES`` pages that mark their main text; None without any."""
    marked = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)\b")).select(id_col, F.col(html_col).alias("html"))
    size = marked.count()
    if not size:
        return None
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30) < TRAINING_PAGES / size
    rows = Scratch(pages.sparkSession, "html-text").keep(
        marked.where(chosen).select("html").mapInArrow(_examples, "values array<double>, label double")
        .withColumn("features", array_to_vector("values")).select("features", "label")
    )
    if rows.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(rows)
    return BoostedTrees([_as_arrays(tree._java_obj.rootNode()) for tree in model.trees], list(model.treeWeights))


def main_text(html: str, model: BoostedTrees | None) -> str:
    """Blocks of the elements that stay, joined by line ends."""
    page = _Page(html)
    blocks = page.blocks()
    hints = np.array(page.hints)
    gain = np.where(hints[:, 1] > 0, -1.0, 1.0) if model is None else model.margin(_features(page, blocks))
    parent = page.parent
    best = gain.copy()
    for node in range(len(parent) - 1, 0, -1):
        best[parent[node]] += max(0.0, best[node])
    stays = [True] * len(parent)
    for node in range(1, len(parent)):
        stays[node] = stays[parent[node]] and best[node] > 0
    return "\n".join(block for node, block in blocks if stays[node])


def extract_text(pages: DataFrame, model: BoostedTrees | None, *, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col`` but with ``text``, the main text, in place of any column of that name.

    A null, empty or textless page has an empty text.  Elements that are never
    closed end with the page.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    shared = Shared(pages.sparkSession, model)
    rows = pages.select(*kept, F.coalesce(F.col(html_col), F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.load()
        for batch in batches:
            texts = [main_text(html, trees) if html else "" for html in batch.column("text").to_pylist()]
            yield batch.set_column(batch.num_columns - 1, "text", pa.array(texts, pa.string()))

    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_parquet(spark, table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
