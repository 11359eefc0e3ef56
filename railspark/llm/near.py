"""Near-duplicate detection: fast similarity sketches, banding, and verification on the full sets.

A text is the set of its word shingles. The sketch throws the shingles into bins by hash, round after round, until
every bin has one; from a certain round on each round serves one bin with all shingles, so that every bin fills
whatever the set's size. Texts that agree in all bins of a band are put in one family. Within a family, sets are
compared exactly, block against block, and only links that hold a component together leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.components import components
from railspark.llm.hashing import mix, runs_of, word_hashes
from railspark.llm.text import in_small_batches, split_by_id, stored, without_ids

# 32 bands of 6 bins miss a pair of similarity 0.85 once in 3 million times, one of 0.8 once in 16,000.
BANDS = 32
BAND_BINS = 6
BLOCK = 1024
SHINGLE_WORDS = 5
SIMILARITY = 80

_COLUMNS_AT_ONCE = 2048


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of a text's shingles, sorted. A-Z count as a-z.

    A text with fewer words than a shingle has one shingle of all of them; one without words has none.
    """
    hashes = word_hashes((text or "").encode().lower())
    if 0 < len(hashes) < words:
        return mix(runs_of(hashes, len(hashes)), len(hashes))
    return np.unique(runs_of(hashes, words))


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """For every bin the smallest (round, hash) thrown into it; two sets agree in a bin as often as they are similar."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    empty = filled[0]
    first = 0
    while first < 2 * bins and (filled == empty).any():
        rounds = np.arange(first, min(2 * bins, first + max(1, 4 * bins // len(items))))
        hashes = np.concatenate([mix(items, int(r) + 1) for r in rounds])
        nth = np.repeat(rounds, len(items))
        into = np.where(nth < bins, (hashes >> np.uint64(40)).astype(np.int64) % bins, nth - bins)
        values = (nth.astype(np.uint64) << np.uint64(48)) | (mix(hashes) >> np.uint64(16))
        order = np.lexsort((values, into))
        into, values = into[order], values[order]
        lead = np.flatnonzero(np.diff(into, prepend=-1))
        filled[into[lead]] = np.minimum(filled[into[lead]], values[lead])
        first = int(rounds[-1]) + 1
    return filled


def band_keys(items: np.ndarray) -> np.ndarray:
    """One hash per band of the sketch."""
    bins = sketch(items, BANDS * BAND_BINS).reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = mix(keys + bins[:, i], i + 1)
    return keys.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py(), words)
                sizes.append(len(items))
                keys.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                bands.append(band_keys(items) if len(items) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is connected with, by intersections of at least that percentage of unions."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [at, at + _COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - at)), np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets], np.float64)
    # Row by row, so that the wider numbers are never held for all pairs at once.
    near = np.array([(100 + percent) * row.astype(np.float64) >= percent * (size + sizes) for row, size in zip(common, sizes, strict=True)])
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        lower = np.array([label[row].min() for row in near])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _verified_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each family as all links above the similarity would.

    A family is dealt into blocks of about ``BLOCK`` documents, and each pair of blocks is a group of its own.
    """
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    placed = families.withColumnRenamed("node", "doc_id").join(blocks, "component").withColumn("own", own)

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingles(t.as_py(), words).tobytes() for t in batch.column("text")]
            columns = [batch.column(c) for c in ("doc_id", "component", "n_blocks", "own")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], ["doc_id", "component", "n_blocks", "own", "items"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        first = _linked([np.frombuffer(b.as_py(), np.uint64) for b in table.column("items")], percent)
        joined = first != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[first[joined]]})

    members, _ = split_by_id(in_small_batches(docs).select("doc_id", "text"), placed)
    sets = placed.join(members, "doc_id").select("doc_id", "component", "n_blocks", "own", "text")
    sets = sets.mapInArrow(to_sets, "doc_id long, component long, n_blocks int, own int, items binary")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "items"
    )
    return pairs.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Takes doc_id and text. Documents are linked when the intersection of their shingle sets is at least
    ``percent`` of the union. A document without words is linked with nothing, and one with a NULL id is kept.
    Rows with equal ids count as one document that has all their texts' links.
    """
    rows = stored(_sketched(docs, words), "text-sketches")
    sets = rows.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")
    )
    members = stored(sets.select("first_id", F.explode("bands").alias("band")), "text-bands")
    hubs = members.groupBy("band").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = stored(components(members.join(hubs, "band").select(F.col("first_id").alias("a"), "b")), "text-families")
    links = stored(_verified_links(docs, families, words, percent), "text-links")
    found = components(links).withColumnRenamed("node", "first_id")
    groups = sets.select("set_key", "first_id").join(found, "first_id", "left")
    least = groups.select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return rows.join(least, "set_key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """The documents that stay, in the columns of ``docs``; one with a NULL id always does."""
    return without_ids(docs, near_duplicates(docs, words, percent).where("not kept"))
