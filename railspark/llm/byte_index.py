"""Removal of long repeated byte strings with a run-length index of their text.

Groups of snippets that may share strings are indexed by a Burrows-Wheeler transform. In repetitive text it has few
runs, and only where a run begins has the common prefix of two neighbouring suffixes to be compared: it is one
shorter for each next text position until the next such sample. Streaming over the text gives the match length of
every position that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.hashing import mix
from railspark.llm.repeats import Windows, covered, repeated_places, resolve, whole, with_runs

WINDOW_BYTES = 100
_GRAM = 32
_SEPARATOR = 255  # occurs in no UTF-8 text
_KEEP = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)  # the first n of eight bytes


def _grams(raw: np.ndarray) -> np.ndarray:
    """A hash of every 32 consecutive bytes."""
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)
    eights = np.ascontiguousarray(words).view(np.uint64).ravel()
    total = eights[:-24] * np.uint64(0x9E3779B97F4A7C15)
    for at in (8, 16, 24):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + eights[at : len(eights) - 24 + at]
    return mix(total)


BYTES = Windows(WINDOW_BYTES, _GRAM, lambda text: np.frombuffer(text, np.uint8), _grams)


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers in the order of the bytes; zeros follow the text."""
    padded = np.append(text, np.zeros(7, np.uint8))
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").ravel().astype(np.uint64)


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. ``left`` is the distance of each place to its part's separator.

    Sorts by eight bytes and then doubles the length, each time only among suffixes that are still equal. Separators
    count as different, the earlier one smaller.
    """
    n = len(text)
    key = _eights(text) & _KEEP[np.minimum(left + 1, 8)]
    order = np.argsort(key)
    fresh = np.concatenate([[True], np.diff(key[order]) != 0, [True]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh[:-1], np.arange(n), 0))
    length = 8
    while len(slots := np.flatnonzero(~(fresh[:-1] & fresh[1:]))):
        at = order[slots]
        after = np.where(left[at] >= length, rank[np.minimum(at + length, n - 1)], n + at)
        key = rank[at] * (2 * n) + after
        by = np.argsort(key)
        order[slots] = at[by]
        fresh[slots] = np.concatenate([[True], np.diff(key[by]) != 0])
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh[slots], slots, 0))
        length *= 2
    return order


def match_lengths(text: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every position, how far its suffix agrees with the one before it in sorted order.

    Computed at the beginnings of the runs of the Burrows-Wheeler transform alone and carried on from there.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    transform = text[order - 1].astype(np.int16)
    transform[order == 0] = -1
    heads = np.concatenate([[True], transform[1:] != transform[:-1]]) | (transform == _SEPARATOR)
    samples = np.sort(order[heads])
    samples = samples if samples[0] == 0 else np.append(0, samples)
    length = np.zeros(len(samples), np.int64)
    active = np.flatnonzero(before[samples] >= 0)
    eights = _eights(text)
    while len(active):
        a, b = samples[active] + length[active], before[samples[active]] + length[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differs = eights[a] ^ eights[b]
        length[active] += 8 - sum((differs >= np.uint64(1 << 8 * i)).astype(np.int64) for i in range(8))
        active = active[differs == 0]
    length = np.minimum(length, np.minimum(left[samples], left[before[samples]]))
    last = np.searchsorted(samples, np.arange(n), side="right") - 1
    return np.maximum(0, samples[last] + length[last] - np.arange(n))


def later_windows(parts: list[np.ndarray]) -> np.ndarray:
    """For each window of each part, in order, whether the same bytes begin at an earlier place."""
    ends = np.cumsum([len(p) + 1 for p in parts])
    text = np.full(ends[-1], _SEPARATOR, np.uint8)
    valid = np.zeros(len(text), bool)
    for part, end in zip(parts, ends.tolist(), strict=True):
        text[end - 1 - len(part) : end - 1] = part
        valid[end - 1 - len(part) : end - WINDOW_BYTES] = True
    sizes = np.diff(ends, prepend=0)
    left = np.repeat(ends - 1, sizes) - np.arange(len(text))
    order = suffix_order(text, left)
    groups = np.flatnonzero(match_lengths(text, left, order)[order] < WINDOW_BYTES)
    earliest = np.minimum.reduceat(order, groups)
    later = np.empty(len(text), bool)
    later[order] = order != np.repeat(earliest, np.diff(np.append(groups, len(text))))
    return later[valid]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document without the bytes of long strings that begin earlier in the corpus.

    doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept (the remaining bytes). A string of
    ``WINDOW_BYTES`` bytes counts as earlier in a document with a smaller id, or before in the same document; strings
    are judged on the whole input. A NULL text has no bytes. Exact repetitions of a row count as one document.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, found in zip(texts, runs, strict=True):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered(len(raw), found, WINDOW_BYTES)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    places = repeated_places(docs, BYTES)
    marks = whole(places.where("not first")).unionByName(resolve(docs, places, BYTES, later_windows, keep_first=True))
    return with_runs(docs, marks).withColumn("r", cut("text", "runs")).select("doc_id", "r.*")


def remaining_digests(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the remaining bytes in their place."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

