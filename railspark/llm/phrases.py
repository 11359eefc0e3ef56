"""Phrases whose words occur together more often than their parts suggest, mined from a sample and counted exactly.

A sample of the documents proposes the frequent phrases. A pass over all documents counts, by hash, every phrase whose
two shorter parts (without its last word, without its first) are proposed: the proposals and the border around them.
A last pass counts the text of what was frequent. Where a phrase on the border was frequent, it also counts all longer
phrases that this makes possible, so that nothing is missing whatever the sample holds.

Proposals and frequent phrases reach the tasks as tables of bits of fixed size, one bit per hash. Two phrases on one bit
make a task count a phrase too many, never one too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railspark.llm.hashing import mix, word_hashes
from railspark.llm.text import stored

LONGEST = 5
MIN_COUNT = 100
# A longer phrase hides a part of it that occurs hardly more often: at most 100/COVER times as often.
COVER = 100
TOP = 2000

SAMPLE = 1 / 16
# The sample proposes what it holds half as often as a phrase at the limit would be expected in it.
SAMPLE_MARGIN = 0.5
FILTER_BITS = 1 << 26

_CHUNK = 1 << 20
_HELD = 1 << 22
_UPPER = bytes(range(65, 91))
_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"\n" * len(_ENDS) + b" ")


def _chunks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts with words parted by spaces and pieces by line feeds, cut between pieces into parts of about a megabyte."""
    data = b"\n".join(texts).translate(_PLAIN) + b"\n"
    at = 0
    while at < len(data):
        end = data.find(b"\n", at + _CHUNK) + 1 or len(data)
        yield data[at:end]
        at = end


def _has(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes & np.uint64(len(bits) * 64 - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0


def _read(chunk: bytes, salt: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a chunk: its text with single spaces, where each word starts and ends, its piece and its hash."""
    raw = np.frombuffer(chunk, np.uint8)
    gap = (raw == 32) | (raw == 10)
    after_gap = np.concatenate([[True], gap[:-1]])
    first = ~gap & after_gap
    piece = np.cumsum(raw == 10, dtype=np.int32)[first]
    keep = ~(gap & after_gap)
    plain = np.where(gap, np.uint8(32), raw)[keep]
    starts = np.flatnonzero(first[keep])
    ends = np.append(starts[1:], len(plain)) - 1 if len(starts) else starts
    return plain, starts, ends, piece, word_hashes(plain.tobytes(), (starts, ends)) + salt


def _by_length(piece: np.ndarray, words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every length the hash of the phrase at each word, and whether it lies in one piece."""
    codes = mix(words)
    for length in range(1, min(longest, len(words)) + 1):
        if length > 1:
            codes = mix(codes[:-1] + words[length - 1 :], length)
        yield length, codes, piece[: len(codes)] == piece[length - 1 :]


def _chunks_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, tuple]]:
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            texts = [t.as_py().encode() for t in batch.column(1).filter(pc.equal(langs, lang))]
            salt = word_hashes(b"_" + lang.encode("unicode_escape").replace(b" ", b"_"))[0]
            for chunk in _chunks(texts):
                yield lang, _read(chunk, salt)


def _counted_codes(docs: DataFrame, longest: int, proposed: np.ndarray | None = None) -> DataFrame:
    """(code, count): how often phrases occur, by hash; of longer ones only those whose two parts are proposed."""
    shared = docs.sparkSession.sparkContext.broadcast(proposed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed = shared.value

        def combined(held: list[np.ndarray]) -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "count"])

        held, size = [], 0
        for _, (_, _, _, piece, words) in _chunks_by_language(batches):
            parts = None
            for _, codes, inside in _by_length(piece, words, longest):
                if proposed is not None:
                    if parts is not None:
                        inside = inside & parts[:-1] & parts[1:]
                    parts = _has(proposed, codes)
                held.append(codes[inside])
                size += len(held[-1])
            if size > _HELD:
                yield combined(held)
                held, size = [], 0
        if size:
            yield combined(held)

    return docs.mapInArrow(run, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def _counted_phrases(docs: DataFrame, longest: int, proposed: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """Exact counts of the frequent phrases, and of those that may be frequent but were never counted.

    A longer phrase was counted if its two parts are proposed. If it was not, it may be frequent as long as its parts
    may be. Length 0 counts the words of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposed, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, frequent = shared.value
        for lang, (plain, starts, ends, piece, words) in _chunks_by_language(batches):
            lengths, texts, counts = [np.zeros(1, np.int32)], [pa.array([""])], [np.array([len(words)])]
            parts = able = None
            for length, codes, inside in _by_length(piece, words, longest):
                here = inside & _has(frequent, codes)
                if length > 1:
                    counted = parts[:-1] & parts[1:]
                    here = inside & able[:-1] & able[1:] & (here | ~counted)
                parts, able = _has(proposed, codes), here
                at = np.flatnonzero(here)
                _, first, count = np.unique(codes[at], return_index=True, return_counts=True)
                low, sizes = starts[at[first]], ends[at[first] + length - 1] - starts[at[first]]
                offsets = np.append(0, np.cumsum(sizes))
                text = plain[np.repeat(low - offsets[:-1], sizes) + np.arange(offsets[-1])]
                texts.append(pa.StringArray.from_buffers(len(low), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)))
                lengths.append(np.full(len(low), length, np.int32))
                counts.append(count)
            columns = [pa.array(np.concatenate(lengths)), pa.concat_arrays(texts), pa.array(np.concatenate(counts))]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns], ["lang", "length", "phrase", "count"])

    counts = docs.mapInArrow(run, "lang string, length int, phrase string, count long")
    return counts.groupBy("lang", "length", "phrase").agg(F.sum("count").alias("count"))


def _bits(codes: DataFrame, n_bits: int) -> np.ndarray:
    """A table of that many bits (a power of two) with the bit of each code set."""
    place = codes.select(F.col("code").bitwiseAND(F.lit(n_bits - 1)).alias("place"))
    slots = place.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    table = slots.toArrow()
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[table.column("slot").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bits


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, sample: float = SAMPLE, n_bits: int = FILTER_BITS
) -> DataFrame:
    """lang, length, phrase and count of all phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    A row of length 0 per language counts all its words.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    least = max(2, int(min_count * sample * SAMPLE_MARGIN))
    proposed = _bits(_counted_codes(docs.sample(sample, seed=7), longest - 1).where(F.col("count") >= least), n_bits)
    frequent = _bits(_counted_codes(docs, longest, proposed).where(F.col("count") >= min_count), n_bits)
    return _counted_phrases(docs, longest, proposed, frequent).where((F.col("count") >= min_count) | (F.col("length") == 0))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, cover: int = COVER, top: int = TOP, **mining: float) -> DataFrame:
    """The highest-scoring phrases of two to five words of each language: lang, rank, phrase, a, l, r, n and score.

    Takes lang (NULL: ``und``) and text (NULL: empty). Texts are lower-cased from A to Z, split into pieces at
    ``.,;:!?`` and line ends, and pieces into words at spaces and tabs. a counts the phrase, l and r its two parts at
    the cut that gives the lowest score, n all words of the language; score is 1000 * a * n / (l * r), rounded down. A
    phrase inside a longer one with ``100 * count(longer) >= cover * a`` is left out. Repeated rows count each time; a
    table without frequent phrases gives no rows.
    """
    frequent = stored(frequent_phrases(docs, min_count, **mining), "frequent-phrases")
    totals = frequent.where("length = 0").select("lang", F.col("count").alias("n"))
    long = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right"))
    size_of = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(size_of("left", "l"), ["lang", "left"]).join(size_of("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    score = F.expr("cast((cast(a as decimal(17,0)) * 1000BD * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) as long)")
    cuts = cuts.withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r", "n", "a")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.*")

    starts = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("start")
    inner = long.where("length > 2").select("lang", "words", "length", "count", starts)
    sizes = F.sequence(F.lit(2), F.least(F.col("length") - 1, F.col("length") - F.col("start") + 1))
    inner = inner.withColumn("size", F.explode(sizes)).select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "count")
    around = inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {int(cover)} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
