"""Main text of web pages: boosted trees judge every node of a page, and one consistent choice is read off.

There are no pages with known main text to learn from. A bounded number of the given pages lend their texts to random
layouts in which it is known (see ``layouts``); the trees learn from those. Spark trains and applies them; Python tasks
only turn pages into rows of nodes and the judged nodes back into text. The rows of a page stay in order in one
partition from the first of these steps to the last, so nothing is shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.dom import FEATURES, Page, consistent, features
from railspark.llm.layouts import MARKER, Layout
from railspark.llm.text import stored

# Pages that lend their texts to the training layouts, and layouts made of each.
SAMPLE_PAGES = 300
LAYOUTS = 3
TREES = 20
TREE_DEPTH = 5
# Tasks that make and read the training layouts.
TASKS = 16

_ROWS = 20_000


@dataclass(frozen=True)
class Extractor:
    """What attribute tokens speak for, as log odds, and the trees."""

    odds: dict[str, float]
    trees: GBTClassificationModel


def training_pages(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> DataFrame:
    """(html): random layouts filled with the texts of some pages; main text lies in elements with a marker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for html in batch.column(0).to_pylist():
                if texts := [t for t in Page(html).texts if t]:
                    rng = random.Random(len(html))
                    made += [Layout(rng, texts).html() for _ in range(layouts)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], ["html"])

    return pages.where("html <> ''").select("html").limit(sample).repartition(TASKS).mapInArrow(run, "html string")


def _token_odds(made: DataFrame) -> dict[str, float]:
    """The log odds that an element with a token has main text, given that its parent has some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, labels = [], []
            for html in batch.column(0).to_pylist():
                page = Page(html, MARKER)
                holds = _holding(page)
                for up, label, found in zip(page.parent[1:], holds[1:], page.tokens[1:], strict=True):
                    if holds[up]:
                        tokens += found
                        labels += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(labels, pa.int32())], ["token", "label"])

    counts = made.mapInArrow(run, "token string, label int").groupBy("token").agg(F.count("*").alias("n"), F.sum("label").alias("k"))
    return {r["token"]: math.log((r["k"] + 1) / (r["n"] - r["k"] + 1)) for r in counts.where("n >= 5").collect()}


def _holding(page: Page) -> list[int]:
    """1 for the nodes of a training page that hold main text."""
    holds = [int(marked and text is not None) for marked, text in zip(page.marked, page.texts, strict=True)]
    for i in range(len(holds) - 1, 0, -1):
        holds[page.parent[i]] |= holds[i]
    return holds


def fit(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> Extractor | None:
    """Learn from layouts made of at most ``sample`` pages which children of a node with main text have some too.

    None when no page has text.
    """
    made = stored(training_pages(pages, sample, layouts), "page-layouts")
    odds = _token_odds(made)
    if not odds:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page = Page(html, MARKER)
                holds, rows = _holding(page), features(page, odds)
                below = [i for i, up in enumerate(page.parent) if i and holds[up]]
                columns = [pa.array([rows[i] for i in below], pa.list_(pa.float64())), pa.array([holds[i] for i in below], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["features", "label"])

    nodes = stored(made.mapInArrow(run, "features array<double>, label int"), "page-nodes")
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, minInstancesPerNode=5, seed=1)
    return Extractor(odds, trees.fit(nodes.select(array_to_vector("features").alias("features"), "label")))


def _named(pages: DataFrame) -> str:
    """The columns that name a page, with their types."""
    return ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))


def _nodes(pages: DataFrame, odds: dict[str, float]) -> DataFrame:
    """The nodes of all pages, page after page; the first of each page carries its id and address and has parent -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(ids: list, parent: list, texts: list, rows: list, source: pa.RecordBatch) -> pa.RecordBatch:
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)
            values = np.fromiter(chain.from_iterable(rows), np.float64, len(rows) * len(FEATURES))
            which = pa.array(ids, pa.int64())
            named = [source.column(c).take(which) for c in range(2)]
            columns = [*named, pa.array(parent, pa.int32()), pa.array(texts, pa.string()), pa.ListArray.from_arrays(offsets, values)]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "parent", "text", "features"])

        for batch in batches:
            ids, parent, texts, rows = [], [], [], []
            for i, html in enumerate(batch.column(2)):
                page = Page(html.as_py() or "")
                ids += [i] + [None] * (len(page.parent) - 1)
                parent += page.parent
                texts += page.texts
                rows += features(page, odds)
                if len(rows) > _ROWS:
                    yield batch_of(ids, parent, texts, rows, batch)
                    ids, parent, texts, rows = [], [], [], []
            if rows:
                yield batch_of(ids, parent, texts, rows, batch)

    return pages.select("page_id", "url", "html").mapInArrow(run, f"{_named(pages)}, parent int, text string, features array<double>")


def extract(pages: DataFrame, extractor: Extractor | None) -> DataFrame:
    """page_id, url, text (main text, one block a line) and n_chars of every page, in rows as given.

    Takes page_id, url and html. White space inside a block becomes one space; character references are decoded. A
    NULL or empty page, or one without main text, gives an empty text.
    """
    if extractor is None:
        return pages.select("page_id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    judged = extractor.trees.transform(_nodes(pages, extractor.odds).withColumn("features", array_to_vector("features")))
    judged = judged.select("page_id", "url", "parent", "text", vector_to_array("probability")[1].alias("chance"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts_of(table: pa.Table) -> pa.RecordBatch:
            parent, texts, chances = (table.column(c).to_pylist() for c in ("parent", "text", "chance"))
            roots = [i for i, p in enumerate(parent) if p < 0]
            found = []
            for low, high in zip(roots, [*roots[1:], len(parent)], strict=True):
                chosen = consistent(parent[low:high], chances[low:high])
                found.append("\n".join(t for t, c in zip(texts[low:high], chosen, strict=True) if c and t is not None))
            named = [table.column(c).take(pa.array(roots)).combine_chunks() for c in ("page_id", "url")]
            return pa.RecordBatch.from_arrays([*named, pa.array(found, pa.string())], ["page_id", "url", "text"])

        held = []
        for batch in batches:
            # The last page of a batch may go on in the next one.
            roots = np.flatnonzero(batch.column("parent").to_numpy() < 0)
            if len(roots) and (held or roots[-1]):
                ready = pa.Table.from_batches([*held, batch.slice(0, roots[-1])])
                held = []
                yield texts_of(ready)
                batch = batch.slice(roots[-1])
            held.append(batch)
        if held:
            yield texts_of(pa.Table.from_batches(held))

    return judged.mapInArrow(run, f"{_named(pages)}, text string").withColumn("n_chars", F.length("text").cast("long"))


def main_text(pages: DataFrame) -> DataFrame:
    """Fit on some of the pages' texts and extract the main text of all pages."""
    return extract(pages, fit(pages))
