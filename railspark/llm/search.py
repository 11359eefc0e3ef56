"""Ranked search of a corpus for many queries at once, skipping what cannot enter a query's best documents.

Documents are indexed in blocks of a few megabytes. A block lists, for each term that a query has, the documents with
it and what it adds to their scores, with the largest such impact. For the most frequent terms it also keeps, for
every two of them, the largest impact of both together in a document that has both. That joint maximum is mostly well
below the sum of the two single ones, since the two are reached in different documents.

A query visits a block's lists from the largest impact down. Lists whose bound, joint where there is one, stays below
the query's tenth-best score so far are only looked up for documents that other lists brought up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railspark.llm.hashing import word_hashes, word_spans
from railspark.llm.text import stored

TOP = 10
# Terms for which joint maxima are kept: the most frequent ones that the queries have.
PAIRED_TERMS = 64
# A pass answers as many queries as have this many terms in all.
TERMS_AT_ONCE = 1_000_000
# Bytes of text in a block of the index.
BLOCK = 4 << 20

_NO_ID = -(1 << 63)
_LETTERS = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz")
_UPPER = bytes(range(65, 91))
_PLAIN = bytes(b if b in _LETTERS or b > 127 else b + 32 if b in _UPPER else 32 for b in range(256))
_POSTINGS = "ids binary, sizes binary, terms array<int>, n_docs array<int>, docs binary, counts binary"
_INDEX = "ids binary, terms binary, ends binary, docs binary, impacts binary, joint binary"


def terms_of(text: str | None) -> np.ndarray:
    """Hashes of the distinct terms of a text: runs of digits, letters and characters beyond ASCII, A-Z as a-z."""
    return np.unique(word_hashes((text or "").encode().translate(_PLAIN)))


def _postings(docs: DataFrame, vocabulary: np.ndarray, block_bytes: int) -> DataFrame:
    """One row per block of documents: ids, number of terms, and where and how often the vocabulary's terms occur."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(ids: list[int], texts: list[bytes]) -> dict:
        text = b" ".join(texts).translate(_PLAIN)
        starts, ends = word_spans(text)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        of = np.searchsorted(begins, starts, side="right") - 1
        known = shared.value
        codes = word_hashes(text, (starts, ends))
        place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        match = known[place] == codes
        keys, counts = np.unique(place[match] * len(ids) + of[match], return_counts=True)
        terms, n_docs = np.unique(keys // len(ids), return_counts=True)
        sizes = np.bincount(of, minlength=len(ids))
        return {
            "ids": np.array(ids, np.int64).tobytes(),
            "sizes": sizes.astype(np.int64).tobytes(),
            "terms": terms.astype(np.int32),
            "n_docs": n_docs.astype(np.int32),
            "docs": (keys % len(ids)).astype(np.int32).tobytes(),
            "counts": counts.astype(np.int32).tobytes(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        schema = pa.schema(list(zip(("ids", "sizes", "terms", "n_docs", "docs", "counts"), types, strict=True)))
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(_NO_ID if doc is None else doc)
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size > block_bytes:
                    yield pa.RecordBatch.from_pylist([block(ids, texts)], schema)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([block(ids, texts)], schema)

    return docs.mapInArrow(run, _POSTINGS)


def _weights(postings: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Documents with a term, all their terms, and the weight and number of documents of each term of the vocabulary."""
    counted = postings.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("t")).groupBy("t.terms").agg(F.sum("t.n_docs").alias("n"))
    table = counted.toArrow()
    n_docs = np.zeros(len(vocabulary), np.int64)
    n_docs[table.column("terms").to_numpy()] = table.column("n").to_numpy()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.frombuffer(s.as_py(), np.int64) for s in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([int((s > 0).sum()) for s in each]), pa.array([int(s.sum()) for s in each])], ["n", "total"])

    n, total = postings.select("sizes").mapInArrow(sizes, "n long, total long").agg(F.sum("n"), F.sum("total")).first()
    n, total = n or 0, total or 0
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in n_docs.tolist()], np.int64)
    return n, total, weights, n_docs


def _joint(docs: np.ndarray, impacts: np.ndarray, column: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """For every two of the paired terms the most that one or both add to a document's score."""
    dense = np.zeros((n_docs, n_terms), np.int64)
    dense[docs, column] = impacts
    dense = dense[dense.any(axis=1)]
    if not len(dense):
        return np.zeros((n_terms, n_terms), np.int64)
    return np.stack([(dense + dense[:, [i]]).max(axis=0) for i in range(n_terms)])


def _index(postings: DataFrame, n: int, total: int, weights: np.ndarray, paired: np.ndarray) -> DataFrame:
    """The blocks with impacts in place of counts, and joint maxima of the paired terms."""
    shared = postings.sparkSession.sparkContext.broadcast((weights, paired))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, paired = shared.value
        column_of = np.full(len(weights), -1)
        column_of[paired] = np.arange(len(paired))
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, terms, n_docs, docs, counts = (batch.column(c)[row].as_py() for c in range(6))
                sizes, docs = np.frombuffer(sizes, np.int64), np.frombuffer(docs, np.int32)
                counts = np.frombuffer(counts, np.int32).astype(np.int64)
                of = np.repeat(np.array(terms, np.int64), n_docs)
                length = 10 + 90 * sizes * n // max(total, 1)
                impacts = weights[of] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
                column = column_of[of]
                has = column >= 0
                joint = _joint(docs[has], impacts[has], column[has], len(sizes), len(paired))
                values = [ids, np.array(terms, np.int32).tobytes(), np.cumsum(n_docs, dtype=np.int64).tobytes(), docs.tobytes(), impacts.tobytes(), joint.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], ["ids", "terms", "ends", "docs", "impacts", "joint"])

    return postings.mapInArrow(run, _INDEX)


def reach(maxima: list[int], columns: list[int], joint: np.ndarray) -> list[int]:
    """For every number of lists, from the first, the most that they can add to one document's score.

    Two neighbouring lists count with their joint maximum where one is kept and that gives less.
    """
    bounds = [0]
    for i, most in enumerate(maxima):
        bound = bounds[i] + most
        if i and columns[i] >= 0 and columns[i - 1] >= 0:
            bound = min(bound, bounds[i - 1] + int(joint[columns[i - 1], columns[i]]))
        bounds.append(bound)
    return bounds


class _Block:
    """The lists of one block of documents."""

    def __init__(self, batch: pa.RecordBatch, row: int, n_terms: int, n_paired: int) -> None:
        ids, terms, ends, docs, impacts, joint = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in enumerate(("i8", "i4", "i8", "i4", "i8", "i8")))
        self.ids, self.docs, self.impacts, self.joint = ids, docs, impacts, joint.reshape(n_paired, n_paired)
        self.low, self.high = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
        self.low[terms], self.high[terms] = np.append(0, ends[:-1]), ends
        self.most = np.zeros(n_terms, np.int64)
        if len(terms):
            self.most[terms] = np.maximum.reduceat(impacts, self.low[terms])

    def best(self, terms: np.ndarray, column_of: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``least``, and above 0."""
        terms = terms[self.most[terms] > 0]
        terms = terms[np.argsort(self.most[terms], kind="stable")]
        bounds = reach(self.most[terms].tolist(), column_of[terms].tolist(), self.joint)
        skipped = max(0, int(np.searchsorted(bounds, least, side="left")) - 1)
        if skipped == len(terms):
            return self.ids[:0], self.impacts[:0]
        spans = [slice(a, b) for a, b in zip(self.low[terms].tolist(), self.high[terms].tolist(), strict=True)]
        found = np.concatenate([self.docs[s] for s in spans[skipped:]])
        scores = np.bincount(found, np.concatenate([self.impacts[s] for s in spans[skipped:]])).astype(np.int64)
        docs = np.flatnonzero(scores)
        docs = docs[self.ids[docs] != _NO_ID]
        scores = scores[docs]
        for i in range(skipped, -1, -1):
            able = scores + bounds[i] >= least
            docs, scores = docs[able], scores[able]
            if i and len(docs):
                listed = self.docs[spans[i - 1]]
                place = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
                scores = scores + np.where(listed[place] == docs, self.impacts[spans[i - 1]][place], 0)
        return self.ids[docs], scores


def _answers(index: DataFrame, queries: list[np.ndarray], n_terms: int, paired: np.ndarray, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each query among the blocks that one task reads."""
    shared = index.sparkSession.sparkContext.broadcast((queries, paired))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, paired = shared.value
        column_of = np.full(n_terms, -1)
        column_of[paired] = np.arange(len(paired))
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch, row, n_terms, len(paired))
                for q, terms in enumerate(queries):
                    ids, scores = held[q]
                    more, theirs = block.best(terms, column_of, int(scores[-1]) if len(scores) == top else 1)
                    if len(more):
                        ids, scores = np.append(ids, more), np.append(scores, theirs)
                        order = np.lexsort((ids, -scores))[:top]
                        held[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(held):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _in_turns(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The queries in parts that have a bounded number of terms: their ids, and the terms of each."""
    ids, queries, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item_id"])
        queries.append(terms_of(row["text"]))
        size += 1 + len(queries[-1])
        if size > TERMS_AT_ONCE:
            yield ids, queries
            ids, queries, size = [], [], 0
    if ids:
        yield ids, queries


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK) -> DataFrame:
    """The highest-scoring documents of every item: item_id, rank (from 1), doc_id and score.

    Takes doc_id and text of the documents, item_id and text of the items. A document's score sums, over the distinct
    terms it shares with the item, a weight that falls with the documents that have the term, times a share that rises
    with its occurrences and falls with the document's length. Equal scores rank by doc_id; scores of 0 are left out.
    NULL and empty texts have no terms. Repeated document rows are documents of their own, repeated items count once,
    and a document with a NULL id counts in the weights but is never an answer.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = stored(items.select("item_id", "text").distinct(), "search-items")
    found = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for ids, queries in _in_turns(items):
        vocabulary = np.unique(np.concatenate(queries))
        if not len(vocabulary):
            continue
        queries = [np.searchsorted(vocabulary, q) for q in queries]
        postings = stored(_postings(docs, vocabulary, block_bytes), "search-postings")
        n, total, weights, n_docs = _weights(postings, vocabulary)
        paired = np.argsort(-n_docs, kind="stable")[:PAIRED_TERMS]
        index = stored(_index(postings, n, total, weights, paired), "search-index")
        answers = _answers(index, queries, len(vocabulary), paired, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        answers = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = found.unionByName(stored(answers.join(named, "query").select(found.columns), "search-answers"))
    return found
