"""Toxicity by compression distance: which of two dictionaries makes the words of a text shorter.

Two zstandard dictionaries are trained apart: one on the ordinary texts, one on what toxic texts say that ordinary
ones hardly do. Every word of a text is a window that is compressed with both. Words are coded so that only equal
beginnings match, inflected forms included; the fewer bytes a word takes with the toxic dictionary, the more of it
is toxic wording. A few counts of these savings per text give the score, by a logistic curve fitted to texts that
the dictionaries had not seen.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from sys import intern

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import in_small_batches

# Labelled texts that are used at most, of each kind.
SAMPLE_TEXTS = 2000
DICTIONARY_BYTES = 65_536
CACHED_WORDS = 100_000
CACHED_CODES = 50_000
TOXIC_SCORE = 0.7
# A beginning is toxic wording when it is so many times as frequent in toxic texts.
TIMES_AS_FREQUENT = 12
# Saved bytes from which a window counts: one letter and a half.
LEAST_SAVED = 6
FOLDS = 3

_STRIP = ".,;:!?\"'()"
_BYTES = [bytes((i,)) for i in range(256)]
_SHORTEST = 4
# Text without spaces is cut into windows of so many letters.
_LONGEST = 32
# Both dictionaries end in these bytes and every window too: zstandard looks for no matches in the last few bytes.
_TAIL = bytes(range(33, 65))

_ORDINARY_CURVE = (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def _windows(text: str) -> list[str]:
    """The words in lower case, without punctuation around them, each with the space that ends it."""
    words = [f"{w} " for raw in text.lower().split() if (w := raw.strip(_STRIP))]
    if len(max(words, key=len, default="")) <= _LONGEST:
        return words
    return [w[at : at + _LONGEST] for w in words for at in range(0, len(w), _LONGEST)]


@lru_cache(maxsize=CACHED_CODES)
def _coded(window: str) -> bytes:
    """Four bytes for every byte of a word, which depend on all before it: only equal beginnings have equal codes."""
    code, codes = 0, array("I")
    for byte in window.encode():
        code = zlib.crc32(_BYTES[byte], code)
        codes.append(code)
    return codes.tobytes()


def _beginnings(window: str) -> list[str]:
    """The beginnings of a word from four letters on; a shorter word counts as a whole."""
    return [window[:n] for n in range(min(_SHORTEST, len(window)), len(window) + 1)]


class _Wording:
    """How often the beginnings of words occur in some texts, and in how many of the texts; all, or those asked for."""

    def __init__(self, texts: list[Counter], asked: set[str] | None = None) -> None:
        self.texts, self.uses, self.n_texts, self.n_uses = Counter(), Counter(), len(texts), 0
        counted: dict[str, list[str]] = {}
        for text in texts:
            own: Counter = Counter()
            for window, n in text.items():
                if window not in counted:
                    counted[window] = [b for b in _beginnings(window) if asked is None or b in asked]
                for beginning in counted[window]:
                    own[beginning] += n
            self.texts.update(own.keys())
            self.uses.update(own)
            self.n_uses += text.total()

    def frequency(self, beginning: str) -> float:
        return (self.uses[beginning] + 0.5) / (self.n_uses + 1)

    def spread(self, beginning: str) -> float:
        return (self.texts[beginning] + 0.5) / (self.n_texts + 1)


def _without_copies(texts: list[Counter]) -> list[Counter]:
    """Leaves out texts that share half of six minimal word hashes with one earlier text, so that no text counts often."""
    holders: dict[tuple[int, int], list[int]] = {}
    kept = []
    for nth, text in enumerate(texts):
        words = {w.encode() for w in text if len(w) > 6} or {" ".join(text).encode()}
        least = [(salt, min(zlib.crc32(w, salt * 7919) for w in words)) for salt in range(6)]
        alike = Counter(other for x in least for other in holders.get(x, ()))
        if max(alike.values(), default=0) < 3:
            kept.append(text)
        for x in least:
            holders.setdefault(x, []).append(nth)
    return kept


def _stems(toxic_texts: list[Counter], ordinary_texts: list[Counter]) -> set[str]:
    """The shortest beginnings that mark toxic wording: far more frequent there, and not in a few texts alone."""
    toxic = _Wording(toxic_texts)
    often = max(4, toxic.n_texts // 100)
    candidates = {stem for stem, n in toxic.texts.items() if n >= often}
    ordinary = _Wording(ordinary_texts, candidates)

    def marks(stem: str) -> bool:
        return (
            toxic.frequency(stem) > TIMES_AS_FREQUENT * ordinary.frequency(stem)
            and toxic.spread(stem) > 3 * ordinary.spread(stem)
        )

    marked = set(filter(marks, candidates))
    longer: dict[str, int] = {}
    for stem in marked:
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic.texts[stem])
    whole = {stem for stem in marked if longer.get(stem, 0) < 0.6 * toxic.texts[stem]}
    return {stem for stem in whole if whole.isdisjoint(_beginnings(stem)[:-1])}


def _train(samples: list[bytes]) -> bytes:
    """Content of a trained dictionary; of few samples, which can't be trained on, the samples themselves."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:]
    return trained[trained.rindex(b"\x08\0\0\0") + 4 :]  # the content follows the last of three repeat offsets


def _dictionaries(toxic: list[Counter], ordinary: list[Counter]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary. Toxic wording is kept out of the one, all other words out of the other."""
    stems = _stems(toxic, ordinary)
    telling = {w for w in set().union(*toxic, *ordinary) if not stems.isdisjoint(_beginnings(w))}

    def samples(texts: list[Counter], marked: bool) -> list[bytes]:
        chosen = (sorted(w for w in text if (w in telling) == marked) for text in texts)
        return [b"".join(map(_coded, words)) for words in chosen if words]

    known = _train(samples(toxic, True)) if stems else b""
    # Training keeps what fits its size. The other stems are put before it, so that none is lost.
    lost = b"".join(code for code in map(_coded, sorted(stems)) if code not in known)
    return _train(samples(ordinary, False)), lost + known


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_dict_id=0,
        min_match=4,
        strategy=zstandard.STRATEGY_BTLAZY2,
    )
    known = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


class _Savings(dict):
    """Bytes that a word takes less with the toxic dictionary than with the ordinary one, worked out when asked for."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(toxic)

    def __missing__(self, window: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        coded = _coded(window) + _TAIL
        self[window] = saved = len(self.ordinary.compress(coded)) - len(self.toxic.compress(coded))
        return saved


_savings = lru_cache(maxsize=1)(_Savings)


def _features(saved: np.ndarray) -> tuple[float, ...]:
    """From the savings of a text's windows: 1, how many count and count twice, the three largest, their share, length."""
    once, twice = int((saved >= LEAST_SAVED).sum()), int((saved >= 2 * LEAST_SAVED).sum())
    top = sum(sorted(saved[saved > 0].tolist())[-3:]) / (3 * LEAST_SAVED)
    return 1.0, math.log1p(once), math.log1p(twice), top, 100 * once / (len(saved) + 20), math.log1p(len(saved)) / 5


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton steps."""
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 0.1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge @ weights)
    return tuple(weights.tolist())


@dataclass(frozen=True)
class Dictionaries:
    """The trained dictionaries, and the curve from savings to a score."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple[float, ...] = _ORDINARY_CURVE

    def score(self, texts: list[str]) -> np.ndarray:
        savings = _savings(self.ordinary, self.toxic)
        x = [_features(np.array([savings[w] for w in _windows(text)], np.int64)) for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(x).reshape(-1, 6) @ np.array(self.weights), -30, 30)))


def learn(toxic: list[Counter], ordinary: list[Counter]) -> Dictionaries:
    """Train on texts of both kinds, each given as its windows with their numbers.

    For the curve, the texts of each fold are measured with dictionaries trained on the other folds.
    """
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    if not toxic or not ordinary:
        return Dictionaries()
    x, y = [], []
    for fold in range(FOLDS):
        others = [[t for i, t in enumerate(texts) if i % FOLDS != fold] for texts in (toxic, ordinary)]
        savings = _Savings(*_dictionaries(*others))
        for label, texts in ((1.0, toxic), (0.0, ordinary)):
            for text in texts[fold::FOLDS]:
                x.append(_features(np.repeat([savings[w] for w in text], list(text.values())).astype(np.int64)))
                y.append(label)
    return Dictionaries(*_dictionaries(toxic, ordinary), _fit_curve(np.array(x), np.array(y)))


def fit(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> Dictionaries:
    """Train on (doc_id, text, toxic). Rows with a NULL label or text are ignored.

    The sample is bounded: up to ``sample`` texts of each kind, chosen by a hash of the id, each read as a whole.
    Their distinct words with numbers are all that reaches the driver. Without texts of both kinds every score is
    that of an ordinary text.
    """

    @F.pandas_udf("words array<string>, uses array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counts = [Counter(_windows(text)) for text in texts]
        return pd.DataFrame({"words": [list(c) for c in counts], "uses": [list(c.values()) for c in counts]})

    def vocabularies(kind: int) -> list[Counter]:
        of_kind = labelled.where((F.col("toxic") == kind) & F.col("text").isNotNull())
        chosen = in_small_batches(of_kind).orderBy(F.xxhash64("doc_id"), "text").limit(sample).select(counted("text").alias("c")).select("c.*")
        return [Counter(dict(zip(map(intern, r["words"]), r["uses"], strict=True))) for r in chosen.toLocalIterator()]

    return learn(vocabularies(1), vocabularies(0))


def score(docs: DataFrame, model: Dictionaries) -> DataFrame:
    """The documents with ``score``, from 0 to 1, from the whole text alone; a NULL text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return in_small_batches(docs).withColumn("score", scored(F.coalesce("text", F.lit(""))))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_labels(docs: DataFrame, labels: DataFrame) -> Dictionaries:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks, but never from rows that are held out."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    known = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS) for kind in (0, 1)]
    # At most twice SAMPLE_TEXTS rows of two numbers, so the texts stay where they are.
    return fit(docs.select("doc_id", "text").join(F.broadcast(known[0].unionByName(known[1])), "doc_id"))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) of every document."""
    return score(docs.select("doc_id", "text"), fit_labels(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The documents that score below the threshold, in the columns of ``docs``."""
    rows = score(docs.select("text", F.struct("*").alias("_row")), fit_labels(docs, labels))
    return rows.where(F.col("score") < threshold).select("_row.*")
