"""Removal of repeated passages with suffix trees, split by the words that their suffixes share.

All suffixes that may repeat are dealt into groups that fit a task. Each group is sorted as a suffix tree level by
level: two suffixes are below the same node of depth 2d when they are below one of depth d and so are their
continuations after d words. A node as deep as a window with two leaves or more is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.hashing import runs_of, word_hashes
from railspark.llm.repeats import Windows, covered, repeated_places, resolve, whole, with_runs

WINDOW_WORDS = 35
_GRAM = 8

WORDS = Windows(WINDOW_WORDS, _GRAM, word_hashes, lambda symbols: runs_of(symbols, _GRAM))


def nodes_at(symbols: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix the node of that depth which it lies below; suffixes that are too short get one of their own."""
    n = len(symbols)
    node = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reached = 1
    while reached < depth:
        step = min(reached, depth - reached)
        after = np.arange(n, 2 * n)
        after[: n - step] = node[step:]
        node = np.unique(node * (2 * n) + after, return_inverse=True)[1].astype(np.int64)
        reached += step
    return node


def repeated_windows(parts: list[np.ndarray]) -> np.ndarray:
    """For each window of each part, in order, whether its words begin at another place too."""
    symbols = np.unique(np.concatenate(parts), return_inverse=True)[1].astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    # A symbol of its own after each part keeps passages from running over its end.
    symbols = np.insert(symbols, ends, len(symbols) + np.arange(len(parts)))
    node = nodes_at(symbols, WINDOW_WORDS)
    begins = ends - sizes + np.arange(len(parts))
    counts = sizes - WINDOW_WORDS + 1
    at = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    return np.bincount(node)[node[at]] > 1


def remove_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without the words of passages that occur at two places or more.

    doc_id, n_words, n_removed and kept (the remaining words, joined by blanks). All copies of a passage of
    ``WINDOW_WORDS`` words go, the first included; passages are judged on the whole input. A NULL text has no words.
    Exact repetitions of a row count as one document.
    """
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, found in zip(texts, runs, strict=True):
                words = (text or "").encode().split()
                gone = covered(len(words), found, WINDOW_WORDS)
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
                rows.append((len(words), int(gone.sum()), kept.decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    places = repeated_places(docs, WORDS)
    marks = whole(places.where("not alone")).unionByName(resolve(docs, places, WORDS, repeated_windows, keep_first=False))
    return with_runs(docs, marks).withColumn("r", cut("text", "runs")).select("doc_id", "r.*")


def remaining_digests(docs: DataFrame) -> DataFrame:
    """``remove_passages`` with the SHA-256 of the remaining words in their place."""
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
