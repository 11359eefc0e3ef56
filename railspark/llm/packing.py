"""Packing of tokenised documents into training sequences by the histogram of their lengths.

Only the number of documents of each length matters for a good packing, and there are at most as many lengths as a
sequence has tokens. The packing is worked out on that histogram, longest first, each length going to the least
full packs that can take it. It yields patterns with counts; the documents then find their place by their rank
among those of equal length.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.text import in_small_batches, stored

CAPACITY = 4096
END_ID = 2
SALTS = 256
CACHED_WORDS = 500_000
# Tokenizers that part words from punctuation do so here, whatever follows.
WORD_END = "([A-Za-z])([.,;:!?])"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of many texts at once, each distinct word being tokenised once.

    Splits at blanks and line feeds and before the punctuation that ends a word, none of which the tokenizer joins
    over, and keeps the ids of up to ``CACHED_WORDS`` words between batches. Where the tokenizer ignores case, so do the
    words kept.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = all(encode(letter) == encode(letter.lower()) for letter in string.ascii_uppercase)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int32)

    def _learn(self, words: list[str]) -> None:
        made = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.int32)])
        sizes = np.fromiter(map(len, made), np.int32, len(made))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int32)])

    def _plain(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case if that changes no id. Special tokens are told apart by case."""
        lower = pc.ascii_lower(texts)
        if not self.ignores_case or any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.special):
            return texts
        return lower

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the bounds of each text in them. The texts hold no NULL."""
        parted = pc.replace_substring_regex(texts.cast(pa.large_string()), WORD_END, r"\1 \2")
        lists = pc.split_pattern_regex(self._plain(parted), "[ \n]+")
        coded = pc.list_flatten(lists).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) + len(words) > CACHED_WORDS:
            self.forget()
        if fresh := [w for w in words if w not in self.index]:
            self._learn(fresh)
        known = pa.array(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words)))
        used = pa.LargeListArray.from_arrays(self.bounds.astype(np.int64), self.ids).take(known).take(coded.indices)
        ends = used.offsets.to_numpy()
        return used.flatten().to_numpy(), (ends - ends[0])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise every text, add the end id, and cut what is longer than a sequence.

    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens; with
    ``with_ids`` also ids. ``tokenizer`` is the path of a tokenizers file that every executor can read.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids, bounds = encoder.encode(part.column(1))
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.int32(end_id)).astype("<i4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        row = (doc, start, len(piece), zlib.crc32(piece.tobytes()), len(own))
                        rows.append((*row, piece) if with_ids else row)
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(cut, schema)


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns (number of sequences, [(length, how many of it)]) that hold all lengths of the histogram.

    Lengths are placed longest first into the packs with the most room. A length that no open pack can take
    opens new ones, which it fills as far as it goes.
    """
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rooms = sorted((room for room in open_packs if room >= length), reverse=True)
        for room in rooms:
            fit = room // length
            while left and open_packs[room]:
                n, pattern = open_packs[room].pop()
                each = min(fit, -(-left // n))
                used = min(n, left // each)
                if used < n:
                    open_packs[room].append((n - used, pattern))
                open_packs[room - each * length].append((used, [*pattern, (length, each)]))
                left -= used * each
            if not left:
                break
        fit = capacity // length
        if left >= fit:
            open_packs[capacity - fit * length].append((left // fit, [(length, fit)]))
        if left % fit:
            open_packs[capacity - left % fit * length].append((1, [(length, left % fit)]))
    return [pack for packs in open_packs.values() for pack in packs]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences: one row per pattern and length, sorted."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for n, pattern in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], sequence, offset, each))
            taken[length] += n * each
            offset += each * length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset", "each"]).sort_values(["length", "rank"])


def place(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, start, length, ...).

    The histogram is the only thing that reaches the driver: one row per length. Ranks are counted within a
    length and one of ``SALTS`` groups, so a length that many documents share is spread over many tasks.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)))
    groups = salted.groupBy("length", "_salt").count()
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = _places(pack_histogram(counts, capacity))
    keys = table["length"].to_numpy(np.int64) << 48 | table["rank"].to_numpy(np.int64)
    ranks, sequences, offsets, each = (table[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset", "each"))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64), side="right") - 1
        nth = rank.to_numpy(np.int64) - ranks[at]
        return pd.DataFrame(
            {"sequence_id": sequences[at] + nth // each[at], "offset": offsets[at] + nth % each[at] * length.to_numpy(np.int64)}
        )

    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "start")) - 1
    return (
        salted.join(before, ["length", "_salt"])
        .withColumn("_place", find("length", rank))
        .select(*rows.columns, "_place.sequence_id", "_place.offset")
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """The place of every piece of every document: the columns of ``pieces`` with sequence_id and offset.

    Takes doc_id and text. A NULL or empty text has the end id alone. Repeated rows are packed each by itself.
    Sequences are numbered from 0 and filled from offset 0 without gaps.
    """
    return place(stored(pieces(docs, tokenizer, capacity, end_id, with_ids), "token-pieces"), capacity)


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The training sequences themselves, (sequence_id, ids), from ``pack(..., with_ids=True)``.

    Padded to the capacity, except where the length is a power of two already.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(parts, lambda p: p["ids"]))
    whole = packed.groupBy("sequence_id").agg(ids.alias("ids"))
    size = F.size("ids")
    padded = F.concat("ids", F.array_repeat(F.lit(pad_id), F.lit(capacity) - size))
    return whole.withColumn("ids", F.when(size.bitwiseAND(size - 1) == 0, F.col("ids")).otherwise(padded))
