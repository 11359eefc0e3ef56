"""Candidates for repeated windows of a corpus, dealt into groups that fit a task's memory.

A window is a fixed number of consecutive symbols of one document, bytes or words. Every window is known by the
smallest hash among the short grams inside it, so equal windows have equal keys, and neighbouring windows mostly
share one. A run of neighbours with one key is a snippet. Only keys that occur at more than one place matter; of
equal snippets one stands for all; and only keys with different snippets need an index of their text to tell which
windows they share. A phrase that very many texts have in different surroundings gives one key more snippets than a
task can index; their windows are compared by hash, which Spark spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import split_by_id, stored

BUCKET_BYTES = 4_000_000


@dataclass(frozen=True)
class Windows:
    """What a window is: how many symbols long, how a text becomes symbols, and the hash of each gram in them."""

    length: int
    gram: int
    symbols: Callable[[bytes], np.ndarray]
    grams: Callable[[np.ndarray], np.ndarray]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every stretch of that many values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def snippets(symbols: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the runs of windows with one key, and the first window of each and the one after its last."""
    if len(symbols) < windows.length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = windows.grams(symbols)
    keys = _least(grams, windows.length - windows.gram + 1)
    # A run also ends where its smallest gram leaves the window, so that equal windows never share a run.
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (grams[: len(keys) - 1] == keys[:-1])]))
    return keys[starts], starts, np.append(starts[1:], len(keys))


def _places(docs: DataFrame, windows: Windows) -> DataFrame:
    """doc_id, key, digest and place (first window * 256 + number of windows) of every snippet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, digests, places = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                symbols = windows.symbols((text.as_py() or "").encode())
                key, start, stop = snippets(symbols, windows)
                raw, size = symbols.tobytes(), symbols.itemsize
                ends = (stop + windows.length - 1) * size
                digests += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip((start * size).tolist(), ends.tolist(), strict=True)]
                ids += [doc] * len(key)
                keys.append(key.view(np.int64))
                places.append(start * 256 + stop - start)
            digest = pa.array(np.array(digests, np.uint64).view(np.int64))
            columns = [pa.array(ids, pa.int64()), pa.array(np.concatenate(keys)), digest, pa.array(np.concatenate(places))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "digest", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key long, digest long, place long")


def repeated_places(docs: DataFrame, windows: Windows) -> DataFrame:
    """The snippets whose key occurs at two places or more, with three flags.

    first: no equal snippet lies earlier; alone: no equal snippet lies elsewhere; mixed: other snippets share the
    key. Rows that repeat a document count as one place.
    """
    # The smaller sides are stored, so that Spark can split a frequent key of the larger ones among tasks.
    rows = stored(_places(docs, windows), "places")
    # Most keys occur once. Counting takes the keys alone, and all later steps only see the others.
    often = stored(rows.groupBy("key").count().where("count > 1").select("key"), "frequent-keys")
    rows = stored(rows.join(often, "key", "left_semi"), "frequent-places")
    place = F.struct("doc_id", "place")
    mixed = rows.groupBy("key").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    mixed = stored(mixed.select("key", F.lit(True).alias("mixed")), "mixed-keys")
    equal = rows.groupBy("key", "digest").agg(F.min(place).alias("lo"), F.max(place).alias("hi"))
    equal = stored(equal.join(mixed, "key", "left").where("mixed or not lo <=> hi"), "equal-snippets")
    flags = [place.eqNullSafe(F.col("lo")).alias("first"), F.expr("lo <=> hi as alone"), F.expr("mixed is not null as mixed")]
    return stored(rows.join(equal, ["key", "digest"]).select("doc_id", "key", "place", *flags), "repeated-places")


def _with_found(docs: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """doc_id, text and ``found``, the given columns of its places, of every document that has places."""
    per_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found")).withColumnRenamed("doc_id", "_id")
    texts, _ = split_by_id(docs.select(F.col("doc_id").cast("long"), "text"), places)
    return texts.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "found")


def _repeated_by_hash(docs: DataFrame, places: DataFrame, windows: Windows, keep_first: bool) -> DataFrame:
    """(doc_id, start, stop): windows of the places that occur twice or more among them, by a hash of each whole window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(*(batch.column(c) for c in range(3)), strict=True):
                symbols = windows.symbols((text.as_py() or "").encode())
                raw, size = symbols.tobytes(), symbols.itemsize
                spans = [divmod(one["place"], 256) for one in found.as_py()]
                starts = np.concatenate([np.arange(start, start + count) for start, count in spans])
                hashes = [xxhash.xxh3_64_intdigest(raw[a : a + windows.length * size]) for a in (starts * size).tolist()]
                columns = [pa.array([doc.as_py()] * len(starts), pa.int64()), pa.array(starts), pa.array(np.array(hashes, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "window"])

    rows = stored(_with_found(docs, places, "place").mapInArrow(run, "doc_id long, start long, window long"), "window-hashes")
    place = F.struct("doc_id", "start")
    often = rows.groupBy("window").agg(F.min(place).alias("lo"), F.max(place).alias("hi")).where("not lo <=> hi")
    found = rows.join(stored(often.select("window", "lo"), "frequent-windows"), "window")
    found = found.where(~place.eqNullSafe(F.col("lo"))) if keep_first else found
    return found.select("doc_id", "start", (F.col("start") + 1).alias("stop")).distinct()


def resolve(
    docs: DataFrame, places: DataFrame, windows: Windows, repeated: Callable[[list[np.ndarray]], np.ndarray], keep_first: bool
) -> DataFrame:
    """(doc_id, start, stop): runs of windows that ``repeated`` finds among the first snippets of mixed keys.

    ``repeated`` gets the symbols of the snippets of one bucket in the order of the corpus and returns a flag for
    each window of each of them. The number of buckets follows the amount of text, so that each stays small. Keys with
    too much text for a bucket are left to hashes of their windows; ``keep_first`` says whether ``repeated`` leaves out
    the earliest of equal windows.
    """
    wanted = stored(places.where("first and mixed").select("doc_id", "key", "place").distinct(), "mixed-places")
    size = np.dtype(windows.symbols(b"").dtype).itemsize
    sizes = wanted.groupBy("key").agg(F.sum((F.col("place") % 256 + windows.length) * size).alias("n_bytes"))
    total, largest = sizes.agg(F.sum("n_bytes"), F.max("n_bytes")).first()
    n_buckets = 1 + (total or 0) // BUCKET_BYTES
    by_hash = None
    if (largest or 0) > BUCKET_BYTES // 4:
        large = stored(sizes.where(F.col("n_bytes") > BUCKET_BYTES // 4).select("key"), "large-keys")
        by_hash = _repeated_by_hash(docs, wanted.join(large, "key", "left_semi"), windows, keep_first)
        wanted = wanted.join(large, "key", "left_anti")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(c) for c in range(3)), strict=True):
                symbols = windows.symbols((text.as_py() or "").encode())
                for one in found.as_py():
                    start, count = divmod(one["place"], 256)
                    rows.append((doc.as_py(), one["bucket"], start, symbols[start : start + count + windows.length - 1].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "bucket", "start", "symbols"])

    def index(table: pa.Table) -> pa.Table:
        again = table.select(["doc_id", "start"]).to_pandas().duplicated()  # of rows that repeat a document
        table = table.filter(pa.array(~again.to_numpy())).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        parts = [np.frombuffer(b.as_py(), windows.symbols(b"").dtype) for b in table.column("symbols")]
        counts = np.array([len(p) - windows.length + 1 for p in parts])
        flags = repeated(parts)
        begins = np.cumsum(counts) - counts
        edges = np.diff(flags.astype(np.int8), prepend=0)
        edges[begins] = flags[begins]
        closes = np.diff(flags.astype(np.int8), append=0)
        closes[begins + counts - 1] = -flags[begins + counts - 1].astype(np.int8)
        lows, highs = np.flatnonzero(edges == 1), np.flatnonzero(closes == -1)
        of = np.searchsorted(begins, lows, side="right") - 1
        first = table.column("start").to_numpy()[of] - begins[of]
        ids = table.column("doc_id").take(pa.array(of))
        return pa.table({"doc_id": ids, "start": pa.array(lows + first), "stop": pa.array(highs + first + 1)})

    bucket = F.pmod(F.xxhash64("key"), F.lit(n_buckets)).cast("int")
    parts = _with_found(docs, wanted.withColumn("bucket", bucket), "place", "bucket").mapInArrow(cut, "doc_id long, bucket int, start long, symbols binary")
    indexed = stored(parts.groupBy("bucket").applyInArrow(index, "doc_id long, start long, stop long"), "repeated-windows")
    return indexed if by_hash is None else indexed.unionByName(by_hash)


def with_runs(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """doc_id, text and ``runs``, the marked runs of windows (start, stop) of each document; NULL where there are none."""
    runs = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")).withColumnRenamed("doc_id", "_id")
    marked, others = split_by_id(docs.select(F.col("doc_id").cast("long"), "text"), marks)
    found = marked.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "runs")
    return found.unionByName(others, allowMissingColumns=True)


def whole(places: DataFrame) -> DataFrame:
    """All windows of the given snippets, as (doc_id, start, stop)."""
    start = F.shiftright("place", 8)
    return places.select("doc_id", start.alias("start"), (start + F.col("place") % 256).alias("stop"))


def covered(n: int, runs: Iterable[dict] | None, length: int) -> np.ndarray:
    """Which of n symbols lie in a window of the runs."""
    edges = np.zeros(n + 1, np.int64)
    for run in () if runs is None else runs:
        if run["start"] < n:
            edges[run["start"]] += 1
            edges[min(n, run["stop"] + length - 1)] -= 1
    return np.cumsum(edges[:-1]) > 0
